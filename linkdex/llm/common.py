"""Steps shared by the text-preparation operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex import session as S


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read
    back: computed once, readable by every executor, safe from lost ones."""
    spark = df.sparkSession
    path = S.scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> F.Column:
    """Fold number of a row: crc32 of the key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """Documents with a non-null label, at most ``max_rows`` of them.

    Labels are drawn in the order of a hash of their key, so the sample is
    random and the same on every run.  Its size is bounded, hence the
    broadcast.  A key labelled twice counts once, with its greatest label.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(label).cast("int").alias("__label"))
        .orderBy(F.xxhash64(key), key)
        .limit(max_rows)
    )
    return docs.join(F.broadcast(chosen), key)
