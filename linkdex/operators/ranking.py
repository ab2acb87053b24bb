"""Ordering and cut-off operators over (title, score) rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Scores are compared at this many decimal places wherever ties decide an
# order or a cut, so that summation-order noise cannot reorder equal scores.
TIE_DECIMALS = 9


def by_score(score: str = "score", name: str = "title") -> list[Column]:
    """Sort order of a ranking: highest rounded score first, then by name."""
    return [F.desc(F.round(F.col(score), TIE_DECIMALS)), F.asc(name)]


def sort_by_score(ranking: DataFrame, score: str = "score", name: str = "title") -> DataFrame:
    """All rows, highest score first, equal scores by name (code-point order)."""
    return ranking.orderBy(*by_score(score, name))


def top_k(ranking: DataFrame, k: int = 100, score: str = "score", name: str = "title") -> DataFrame:
    """The k highest rows; planned as a per-partition top-k and one merge."""
    return ranking.orderBy(*by_score(score, name)).limit(k)


def top_k_with_ties(ranking: DataFrame, k: int = 100, score: str = "score", name: str = "title") -> DataFrame:
    """The k highest rows plus every row tied with the k-th (rounded scores).

    The k-th rounded score comes from a top-k of the rounded column (one small
    merge), and a one-row broadcast filters the ranking: no global window.
    """
    r = F.round(F.col(score), TIE_DECIMALS)
    kth = (
        ranking.select(r.alias("__r"))
        .orderBy(F.desc("__r"))
        .limit(k)
        .agg(F.min("__r").alias("__cut"))
    )
    kept = ranking.crossJoin(F.broadcast(kth)).filter(r >= F.col("__cut")).drop("__cut")
    return kept.orderBy(*by_score(score, name))


def top_k_per_group(
    df: DataFrame,
    groups: list[str],
    order: list,
    k: int,
    pos: str = "pos",
) -> DataFrame:
    """Rows 1..k of every group by ``order``, numbered in ``pos``.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so each map task sends at most k rows per group and a group
    holding most of the data cannot overload one task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(pos, F.row_number().over(w))
    return ranked.filter(F.col(pos) <= k).withColumn(pos, F.col(pos).cast("int"))
