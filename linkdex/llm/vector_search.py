"""Exact nearest vectors by inner product, with a vector-approximation file.

Every number of a vector is replaced by the coarse cell that it falls into.
The cells alone bound each inner product from both sides, and the bounds rule
out nearly all vectors.  The exact vectors that remain are read from the
highest upper bound down, until no unread one can still enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex.llm.common import stored
from linkdex.llm.vectors import packed, usable, values

QUERY_ROWS, DATA_ROWS = 512, 16_384
CELLS = 16
_READ = 32


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the ``k`` best vectors of a block for
    every query; ties go to smaller ids, and no vector finds itself."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    low = vectors.min(axis=0)
    width = np.maximum(np.ceil((vectors.max(axis=0) - low + 1) / CELLS), 1)
    floor = low + (vectors - low) // width * width
    middle = queries @ floor.T
    upper = middle + (np.maximum(queries, 0) @ (width - 1))[:, None]
    lower = middle + (np.minimum(queries, 0) @ (width - 1))[:, None]
    own = ids[None, :] == query_ids[:, None]
    upper[own] = lower[own] = -np.inf
    k = min(k, len(ids))
    certain = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
    found = []
    for q in range(len(queries)):
        near = np.flatnonzero((upper[q] >= certain[q]) & ~own[q])
        near = near[np.argsort(-upper[q, near], kind="stable")]
        read, scores = 0, np.empty(0)
        while read < len(near):
            if read >= k and np.partition(scores, read - k)[read - k] > upper[q, near[read]]:
                break
            scores = np.concatenate((scores, vectors[near[read : read + _READ]] @ queries[q]))
            read = len(scores)
        best = np.lexsort((near[:read], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[near[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """The ``k`` best partners of every vector for which ``is_query`` holds.

    Each number x counts as floor(``scale`` * x), and the score is the inner
    product of these integers.  Returns (``query_id``, ``rank``, ``key``,
    ``score``), ranks from 1, ties to smaller keys; a vector is no partner of
    itself.  Vectors that are null, empty or hold null or non-finite numbers
    take no part, and only vectors of equal length meet.  Rows that repeat a
    key are one vector, the smallest among them.  Scores are exact as long as
    they stay below 2^53.
    """
    rows = (
        vectors.filter(usable(vector) & F.col(key).isNotNull())
        .withColumn("query", is_query)
        .groupBy(F.col(key).cast("long").alias("id"), "query")
        .agg(F.min(vector).alias("v"))
        .withColumn("v", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double")))
        .withColumn("length", F.size("v"))
    )
    rows = stored(rows, "integer-vectors")
    n, asked = rows.agg(F.count("id"), F.count_if("query")).first()
    blocks, query_blocks = -(-n // DATA_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    part = F.pmod(F.xxhash64("id"), F.lit(blocks))
    data = packed(rows.withColumn("block", part), ["length", "block"], ["id"], "v")
    asked_part = F.pmod(F.xxhash64("id"), F.lit(query_blocks))
    queries = packed(
        rows.filter("query").withColumn("query_block", asked_part).select("length", "query_block", F.col("id").alias("query_id"), F.col("v").alias("q")),
        ["length", "query_block"],
        ["query_id"],
        "q",
    ).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, query_ids, q, ids, v in zip(*batch.columns):
                size = length.as_py()
                found = nearest_in_block(
                    values(query_ids), values(q).reshape(-1, size), values(ids), values(v).reshape(-1, size), k
                )
                yield pa.record_batch(
                    [pa.array(found[0]), pa.array(found[1]), pa.array(found[2].astype(np.int64))],
                    names=["query_id", "id", "score"],
                )

    pairs = queries.join(data, ["length", "block"]).select("length", "query_id", "q", "id", "v")
    local = pairs.repartition(max(1, blocks * query_blocks)).mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
