"""Session-level helpers: the shared checkpoint folder, scratch folders,
size-checked broadcasts and salting of hot join keys."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be broadcast; checked by a count
# before the hint is given, so a broadcast never grows with the data.
BROADCAST_MAX_ROWS = 200_000

# Target number of rows per join key and task; keys with more rows on the big
# side of a join are spread over several salt buckets.
HOT_KEY_ROWS = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage write there, so the folder must be visible to every
    executor.  A missing setting is an error rather than a silent fall back to
    a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder for checkpoints"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; beyond the bound the
    optimizer keeps its shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(
    counts: DataFrame,
    key: str,
    rows: str,
    bucket_rows: int = HOT_KEY_ROWS,
    max_hot: int = BROADCAST_MAX_ROWS,
) -> DataFrame | None:
    """Keys whose row count exceeds a per-task budget, with a bucket count.

    ``counts`` holds one row per key and the number of rows the big side of a
    join has for it.  The budget is raised with the total so that at most
    ``max_hot`` keys qualify, which bounds the broadcast list exactly:
    ``hot keys <= total / budget <= max_hot``.  Returns (key, buckets) hinted
    for broadcast, or None when no key exceeds the budget (one aggregation
    decides that, and the salting joins are then skipped).
    """
    stats = counts.agg(F.sum(rows).alias("total"), F.max(rows).alias("top")).first()
    total, top = stats["total"] or 0, stats["top"] or 0
    budget = max(bucket_rows, math.ceil(total / max_hot))
    if top <= budget:
        return None
    hot = counts.filter(F.col(rows) > budget).select(
        key, F.ceil(F.col(rows) / F.lit(budget)).cast("int").alias("buckets")
    )
    # The list is bounded by max_hot rows; fixing it as a local table keeps
    # every later use from re-running the aggregation behind it.
    spark = counts.sparkSession
    return F.broadcast(spark.createDataFrame(hot.collect(), hot.schema))


def salt_big_side(df: DataFrame, key: str, hot: DataFrame | None, spread: list[str]) -> DataFrame:
    """Add ``salt``: 0 for ordinary keys, a hash of ``spread`` columns modulo the
    key's bucket count for hot keys.  The hot list is broadcast, so this adds
    no shuffle."""
    if hot is None:
        return df.withColumn("salt", F.lit(0))
    h = hot.withColumnRenamed(key, "__hot_key")
    out = df.join(h, df[key] == h["__hot_key"], "left")
    salt = F.when(
        F.col("buckets").isNull(), F.lit(0)
    ).otherwise(F.pmod(F.xxhash64(*spread), F.col("buckets")).cast("int"))
    return out.withColumn("salt", salt).drop("__hot_key", "buckets")


def salt_small_side(df: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Replicate each hot key's row once per bucket; ordinary rows get salt 0."""
    if hot is None:
        return df.withColumn("salt", F.lit(0))
    h = hot.withColumnRenamed(key, "__hot_key")
    out = df.join(h, df[key] == h["__hot_key"], "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)
    return out.withColumn("salt", F.explode(salts)).drop("__hot_key", "buckets")


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    bucket_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on one key that may be hot on the big side.

    The big side's rows per key are counted (partial aggregation, one small
    job); keys above one task's budget are salted on the big side by a hash
    of the whole row and replicated on the small side, so a key holding a
    large share of the rows is spread over many tasks.  Each big row sees
    exactly one copy of its matches, so inner, left, semi and anti joins keep
    their meaning.
    """
    counts = big.groupBy(on).agg(F.count(F.lit(1)).alias("__rows"))
    hot = hot_keys(counts, on, "__rows", bucket_rows=bucket_rows)
    if hot is None:
        return big.join(small, on, how)
    b = salt_big_side(big, on, hot, spread=big.columns)
    s = salt_small_side(small, on, hot)
    return b.join(s, [on, "salt"], how).drop("salt")


def lookup_join(big: DataFrame, table: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join ``big`` to a table with one row per key: broadcast when a count
    proves it small, else shuffled with hot keys of ``big`` spread out."""
    if table.count() <= BROADCAST_MAX_ROWS:
        return big.join(F.broadcast(table), on, how)
    return skew_safe_join(big, table, on, how)
