"""Sketches against exact answers over the small-scale dump."""

from __future__ import annotations


from linkdex.operators import graph as G
from linkdex.operators import index as I
from linkdex.operators import sketch as SK
from linkdex.sources import dump


def lines(spark, data_dir, sf="sf0.01"):
    return dump.read_dump_lines(spark, f"{data_dir}/{sf}/dump_lines.parquet")


def test_distinct_estimates_within_two_percent(spark, data_dir):
    df = lines(spark, data_dir)
    exact_terms = I.term_frequency(df).select("term").distinct().count()
    est = SK.approx_distinct_terms(df).first()["terms"]
    assert abs(est - exact_terms) <= 0.02 * exact_terms
    exact_nodes = G.graph_nodes(df).count()
    est = SK.approx_distinct_nodes(df).first()["nodes"]
    assert abs(est - exact_nodes) <= 0.02 * exact_nodes


def test_df_quantiles_within_rank_bound(spark, data_dir):
    df = lines(spark, data_dir)
    dfs = sorted(r.df for r in I.document_frequency(I.term_frequency(df)).collect())
    t = len(dfs)
    got = {r.q: r.df_q for r in SK.approx_term_df_quantiles(df).collect()}
    assert got[1.0] == dfs[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        lo = sum(1 for v in dfs if v < got[q])
        hi = sum(1 for v in dfs if v <= got[q])
        assert lo - 0.01 * t <= q * t <= hi + 0.01 * t


def test_heavy_hitters(spark, data_dir):
    df = lines(spark, data_dir)
    counts = {r.target: r.links for r in G.in_link_counts(df).collect()}
    e = sum(counts.values())
    got = {r.target: r.links for r in SK.approx_top_link_targets(df).collect()}
    for t, n in counts.items():
        if n >= 0.005 * e:
            assert t in got
        if n < 0.0025 * e:
            assert t not in got
    for t, n in got.items():
        assert abs(n - counts[t]) <= 0.0005 * e
