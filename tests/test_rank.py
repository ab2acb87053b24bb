"""Link ranks: small graphs with known values, dialect differences, salting
of hot sources and resuming a stopped run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import rank as RK
from linkdex.operators import ranking as R
from tests.conftest import as_dict, lines_df, page


def ranks(spark, lines, dialect, rounds=10, **kw):
    return as_dict(RK.link_rank(spark, lines_df(spark, lines), dialect, rounds=rounds, **kw))


# Made-up pages for the test.
CLOSED = [page("A", "[[B]] [[C]]"), page("B", "[[C]]"), page("C", "[[A]]")]


@pytest.mark.parametrize("dialect", ["raw", "clean"])
def test_closed_graph(spark, dialect):
    r1 = ranks(spark, CLOSED, dialect, rounds=1)
    assert r1 == pytest.approx({"A": 0.433333333, "B": 0.291666667, "C": 0.575}, abs=1e-6)
    r10 = ranks(spark, CLOSED, dialect)
    assert r10 == pytest.approx({"A": 1.006779, "B": 0.565320, "C": 1.034153}, abs=1e-6)
    # Round 10 is not the fixed point: the sum is not 3.
    assert sum(r10.values()) == pytest.approx(2.606252, abs=1e-5)


AWKWARD = [
    page("A", "[[B]] [[B]] [[A]] [[Gone]]"),
    page("B", "[[A|alias]] [[]] [[File:x|[[C]] y]] [[C]]"),
    page("C", "no links"),
    page("D", "isolated"),
    "",
    "\t ",
]


def test_awkward_links_raw(spark):
    r = ranks(spark, AWKWARD, "raw")
    expected = {
        "A": 0.190476, "Gone": 0.190476, "B": 0.230952, "C": 0.199077, "A|alias": 0.199077,
        "File:x|[[C": 0.199077, "": 0.199077, "D": 0.15,
    }
    assert r == pytest.approx(expected, abs=1e-6)


def test_awkward_links_clean(spark):
    r = ranks(spark, AWKWARD, "clean")
    expected = {
        "A": 0.190476, "Gone": 0.190476, "B": 0.230952, "C": 0.215437, "A|alias": 0.215437,
        "File:x|C": 0.215437,
    }
    assert r == pytest.approx(expected, abs=1e-6)


def test_top_k_and_ties(spark):
    r = RK.link_rank(spark, lines_df(spark, AWKWARD), "raw")
    ranking = r.select(F.col("node").alias("title"), F.col("rank").alias("score"))
    assert R.top_k(ranking, 2).count() == 2
    tied = R.top_k_with_ties(ranking, 2).collect()
    assert len(tied) == 5
    assert [t.title for t in tied[:2]] == ["B", ""]


DUPLICATE = [page("A", "[[B]]"), page("A", "[[C]]"), page("B", "[[A]]")]


def test_duplicate_title_raw(spark):
    assert ranks(spark, DUPLICATE, "raw", rounds=1) == pytest.approx(
        {"A": 0.433333, "B": 0.716667, "C": 0.716667}, abs=1e-6
    )
    assert ranks(spark, DUPLICATE, "raw") == pytest.approx(
        {"A": 0.934375, "B": 0.868750, "C": 0.868750}, abs=1e-6
    )


def test_duplicate_title_clean(spark):
    assert ranks(spark, DUPLICATE, "clean", rounds=1) == pytest.approx(
        {"A": 0.575, "B": 0.575, "C": 0.575}, abs=1e-6
    )
    # A keeps its greatest link list, [C].
    assert ranks(spark, DUPLICATE, "clean") == pytest.approx(
        {"A": 0.2775, "B": 0.15, "C": 0.385875}, abs=1e-6
    )


def test_boundary_lines(spark):
    lines = [
        "no title [[A]]",
        '<title lang="en">L</title><text>[[ B ]] [[C#]] [[D]]</text>',
        page("E", "[[ B ]]"),
    ]
    raw = ranks(spark, lines, "raw")
    assert set(raw) == {"L", "E", " B ", "C#", "D"}
    clean = ranks(spark, lines, "clean")
    assert set(clean) == {"E", "B"}


def test_empty_corpus(spark):
    assert ranks(spark, [], "raw") == {}
    assert ranks(spark, ["", "  "], "clean") == {}


def test_salting_hot_sources_gives_same_ranks(spark):
    hub = page("Hub", " ".join(f"[[T{i}]]" for i in range(60)))
    lines = [hub, hub.replace("Hub", "Hub2")] + [page(f"T{i}", f"[[Hub]] [[T{(i + 1) % 60}]]") for i in range(60)]
    plain = ranks(spark, lines, "raw")
    salted = ranks(spark, lines, "raw", bucket_rows=5)
    assert salted == pytest.approx(plain, rel=1e-12)
    salted_clean = ranks(spark, lines, "clean", bucket_rows=5)
    assert salted_clean == pytest.approx(ranks(spark, lines, "clean"), rel=1e-12)


def test_unique_titles_total_rank(spark):
    # Every title links somewhere and every target is a title: total rank after
    # i rounds is N - (N - 1) * 0.85^i when seeds sum to 1.
    n = 7
    lines = [page(f"P{i}", f"[[P{(i + 1) % n}]] [[P{(i + 3) % n}]]") for i in range(n)]
    for i in (1, 3):
        total = sum(ranks(spark, lines, "raw", rounds=i).values())
        assert total == pytest.approx(n - (n - 1) * 0.85**i, rel=1e-12)


def test_salted_contributions_are_exact(spark):
    lines = [page("Sandbox", "[[A]] [[B]]")] * 1 + [page("Sandbox", f"[[T{i}]]") for i in range(30)] + CLOSED
    df = lines_df(spark, lines)
    plain = sorted(RK.rank_contributions(spark, df).collect())
    salted = sorted(RK.rank_contributions(spark, df, bucket_rows=3).collect())
    assert plain == salted and len(plain) == 36


def test_results_ignore_row_order_and_partitioning(spark, data_dir):
    from linkdex.operators import index as I
    from linkdex.sources import dump

    lines = dump.read_dump_lines(spark, f"{data_dir}/sf0.001/dump_lines.parquet")
    shuffled = lines.orderBy(F.rand(3)).repartition(5)
    a = as_dict(RK.link_rank(spark, lines, "raw"))
    b = as_dict(RK.link_rank(spark, shuffled, "raw"))
    assert b == pytest.approx(a, rel=1e-12)
    ia = {(r.term, r.title): r.tfidf for r in I.build_index(lines).collect()}
    ib = {(r.term, r.title): r.tfidf for r in I.build_index(shuffled).collect()}
    assert ib == pytest.approx(ia, rel=1e-12)
