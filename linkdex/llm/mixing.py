"""Mixing sources to target sizes, counted in words.

Every source gets a word budget.  Whole copies of the source fill as much of
it as they can; the rest is a subset-sum problem over document lengths.  Only
counts of documents per length enter that search, so it stays small however
many documents there are.  Which documents of a length are taken is decided by
a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex import session as S
from linkdex.llm.arrays import runs, text_bytes, word_spans
from linkdex.llm.common import stored

# The exact search fills the last words of a budget; a proportional choice of
# documents fills what lies before.
SEARCH_WORDS = 20_000

# Documents of one source and length are ranked in groups of about this size.
RANKED_ROWS = 256


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Runs of characters other than blanks, tabs and line ends; 0 for null."""
    counts = np.zeros(len(texts), np.int64)
    for at, to in runs(texts):
        data, ends = text_bytes(texts[at:to])
        starts, _ = word_spans(data, ends)
        counts[at:to] = np.diff(np.searchsorted(starts, ends))
    return pa.array(counts)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with a ``number`` and a ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source; what it would get beyond that goes to the others by weight.
    """
    # One row per source, so this window is small.
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("number", F.lit(len(weights))) + 1)
    numbered = stored(
        sources.withColumn("number", number)
        .withColumn("weight", weight)
        .withColumn("bound", F.col("source_size") * float(most)),
        "sources",
    )
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        # Words per unit of weight, once the sources already at their bound are set aside.
        full = F.col("bound") <= F.col("weight") * level
        used, free = numbered.agg(
            F.coalesce(F.sum(F.when(full, F.col("bound"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
        ).first()
        higher = (share * total - used) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return numbered.withColumn("target", F.least("bound", F.col("weight") * level)).drop("weight", "bound")


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as
    near to ``budget`` as possible without exceeding it."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.floor(counts * (max(0, budget - SEARCH_WORDS) / total)).astype(np.int64)
    left = int(budget - (sizes * take).sum())
    order = np.random.default_rng(seed).permutation(len(sizes))
    while left > SEARCH_WORDS:
        before = left
        for i in order:
            if take[i] < counts[i] and 0 < sizes[i] <= left - SEARCH_WORDS // 2:
                take[i] += 1
                left -= int(sizes[i])
        if left == before:
            break
    # Bounded knapsack: bit w of `sums` says that w words can be reached.
    mask, sums, steps = (1 << (left + 1)) - 1, 1, []
    for i in order:
        spare, part = min(int(counts[i] - take[i]), left // int(sizes[i]) if sizes[i] else 0), 1
        while spare > 0 and not sums >> left:
            part = min(part, spare)
            steps.append((i, part, sums))
            sums |= (sums << (int(sizes[i]) * part)) & mask
            spare, part = spare - part, part * 2
    reached = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> reached & 1:
            reached -= int(sizes[i]) * part
            take[i] += part
    return take


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """What a mix takes of every document.

    Returns ``key``, ``size`` (words of the text), ``source_size``,
    ``target`` and ``taken`` (words the mix takes: the size times the number
    of copies).  Documents without words are taken 0 times.  Rows that repeat
    a key are one document, with the greatest size and source among them.
    """
    read = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
    one = read.groupBy("key").agg(F.max("size").alias("size"), F.max("source").alias("source"))
    sized = stored(one, "document-sizes")
    targets = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets"
    )
    small = S.broadcast_if_small(targets)
    pieces = (
        sized.groupBy("source", "size")
        .count()
        .join(small.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("number", "size", "count", "source_size", "target")
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        whole, target = int(group["source_size"][0]), float(group["target"][0])
        copies = int(target // whole) if whole else 0
        sizes, counts = group["size"].to_numpy(np.int64), group["count"].to_numpy(np.int64)
        extra = fit_budget(sizes, counts, round(target - copies * whole), seed + int(group["number"][0]))
        return pd.DataFrame(
            {"number": group["number"], "size": sizes, "copies": copies, "extra": extra, "documents": counts}
        )

    quotas = stored(
        pieces.groupBy("number").applyInPandas(fit, "number int, size long, copies int, extra long, documents long"),
        "quotas",
    )
    pick = F.xxhash64(F.lit(seed), F.col("key").cast("string"))
    part = F.pmod(F.shiftright("pick", 8), F.ceil(F.col("documents") / RANKED_ROWS).cast("long"))
    placed = (
        sized.join(small.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("key", "number", "size", "source_size", "target", pick.alias("pick"))
        .join(quotas, ["number", "size"])
        .withColumn("part", part)
    )
    # Parts of a length are taken whole, one after the other; one is cut.
    before = Window.partitionBy("number", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("number", "size", "part")
        .agg(F.count(F.lit(1)).alias("rows"), F.first("extra").alias("quota"))
        .withColumn("quota", F.col("quota") - F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .drop("rows")
    )
    rank = F.row_number().over(Window.partitionBy("number", "size", "part").orderBy("pick", "key"))
    chosen = placed.withColumn("rank", rank).join(parts, ["number", "size", "part"])
    copies = F.col("copies") + (F.col("rank") <= F.col("quota")).cast("int")
    return chosen.select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * copies).alias("taken")
    )


def take_mix(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them."""
    copies = mix.filter("taken > 0").select(F.col(key).alias("__key"), F.expr("int(taken / size)").alias("__copies"))
    taken = docs.join(copies, F.col(key).eqNullSafe(F.col("__key")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
