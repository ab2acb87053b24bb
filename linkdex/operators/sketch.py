"""Approximate answers for very large dumps: sketches instead of exact
distinct sets, so only fixed-size summaries cross the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.functions import text as T
from linkdex.operators import corpus as C
from linkdex.operators import graph as G
from linkdex.operators import index as I

# HyperLogLog++ relative standard deviation; 0.5% keeps a 2% bound at 4 sigma.
DISTINCT_RSD = 0.005

# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000

DF_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_terms(dump_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct index terms (exact comparison)."""
    pages = C.non_blank(dump_lines).select(
        T.literal_title("line").alias("title"), T.body("line").alias("body")
    ).filter(F.col("title").isNotNull() & F.col("body").isNotNull())
    terms = pages.select(F.explode(T.tokens(T.strip_markup("body"))).alias("term"))
    return terms.agg(F.approx_count_distinct("term", rsd).cast("long").alias("terms"))


def approx_distinct_nodes(dump_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of raw-graph nodes: titles and link targets."""
    pairs = C.non_blank(dump_lines).select(
        T.raw_title("line").alias("title"), T.raw_links("line").alias("links")
    ).filter(F.col("title").isNotNull())
    names = pairs.select(F.explode(F.array_union(F.array("title"), F.col("links"))).alias("node"))
    return names.agg(F.approx_count_distinct("node", rsd).cast("long").alias("nodes"))


def approx_term_df_quantiles(dump_lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, df_q) for q in 0.5, 0.9, 0.99, 0.999 and the exact maximum at 1.0."""
    dfs = I.document_frequency(I.term_frequency(dump_lines))
    stats = dfs.agg(
        F.percentile_approx("df", DF_QUANTILES, accuracy).alias("qs"), F.max("df").alias("top")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(q) for q in DF_QUANTILES + [1.0]]).alias("q"),
        F.concat("qs", F.array("top")).alias("v"),
    )
    return stats.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.v").cast("long").alias("df_q")
    ).filter(F.col("df_q").isNotNull())


def approx_top_link_targets(dump_lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Targets drawing at least ``share`` of all link occurrences.

    Counts are combined map-side per target, so only one partial count per
    target and task is shuffled; E comes from the same counts.  The counts
    are exact, which meets any error bound on them.
    """
    edges = G.link_edges(dump_lines)
    counts = edges.groupBy(F.col("dst").alias("target")).agg(F.count(F.lit(1)).alias("links"))
    total = counts.agg(F.sum("links").alias("e"))
    kept = counts.crossJoin(F.broadcast(total)).filter(F.col("links") >= F.col("e") * share)
    return kept.select("target", F.col("links").cast("long"))
