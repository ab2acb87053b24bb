"""Title namespaces: the prefix before a title's first ':' when it is a
listed namespace prefix (case-sensitive), mapped to its canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators import ranking as R

MAIN = "(main)"


def with_namespace(nodes: DataFrame, namespaces: DataFrame, name: str = "node") -> DataFrame:
    """Add ``ns``: the canonical namespace of ``name``, '(main)' when unlisted.

    The namespace list is a short fixed table; it is broadcast after a count
    check, so the node table is never shuffled for this lookup.
    """
    ns = S.broadcast_if_small(
        namespaces.select(
            F.col("prefix").alias("__prefix"),
            F.coalesce("canonical", "prefix").alias("__canonical"),
        )
    )
    keyed = nodes.withColumn("__p", T.namespace_prefix(name))
    out = keyed.join(ns, keyed["__p"] == ns["__prefix"], "left")
    return out.withColumn("ns", F.coalesce("__canonical", F.lit(MAIN))).drop(
        "__p", "__prefix", "__canonical"
    )


def namespace_rank_summary(ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Per namespace: node count, rank sum and largest rank."""
    tagged = with_namespace(ranks, namespaces)
    return tagged.groupBy("ns").agg(
        F.count(F.lit(1)).cast("long").alias("nodes"),
        F.sum("rank").alias("score_sum"),
        F.max("rank").alias("score_max"),
    )


def top_pages_per_namespace(ranks: DataFrame, namespaces: DataFrame, k: int = 10) -> DataFrame:
    """The k best nodes of each namespace: (ns, pos, node, score)."""
    tagged = with_namespace(ranks, namespaces)
    best = R.top_k_per_group(
        tagged, ["ns"], [F.desc(F.round("rank", R.TIE_DECIMALS)), F.asc("node")], k
    )
    return best.select("ns", "pos", "node", F.col("rank").alias("score"))
