"""Readers of dump tables, with declared schemas.

Declaring the schema avoids a footer pass to infer it and makes a renamed or
retyped column fail at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DUMP_LINES_SCHEMA = StructType(
    [
        StructField("dump_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("batch_at", TimestampType()),
    ]
)

DUMP_MANIFEST_SCHEMA = StructType(
    [
        StructField("dump_file", StringType()),
        StructField("site", StringType()),
        StructField("dump_date", DateType()),
        StructField("lines_declared", LongType()),
        StructField("bytes_declared", LongType()),
        StructField("sha1", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

SEARCH_QUERIES_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("asked_at", TimestampType()),
        StructField("session_id", StringType()),
        StructField("query", StringType()),
    ]
)

NAMESPACES_SCHEMA = StructType(
    [
        StructField("prefix", StringType()),
        StructField("ns_id", IntegerType()),
        StructField("canonical", StringType()),
        StructField("is_content", BooleanType()),
    ]
)


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines: (dump_file, line_no, line, batch_at)."""
    return spark.read.schema(DUMP_LINES_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DUMP_MANIFEST_SCHEMA).parquet(path)


def read_search_queries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(path)


def read_namespaces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NAMESPACES_SCHEMA).parquet(path)


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain-text dump files as one row per line, blank lines included.

    ``paths`` is a list or one comma-separated string of files and folders.
    Text is kept as written; a line break of any kind ('\\n', '\\r\\n' or a
    lone '\\r') ends a line.
    """
    if isinstance(paths, str):
        paths = [p for p in (s.strip() for s in paths.split(",")) if p]
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_text_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain-text dump files in the dump-lines layout.

    dump_file is the file's path and line_no its 1-based line number, so a
    text dump goes through every job exactly like the table form; batch_at
    is null.
    """
    from linkdex.sources.storage import numbered_lines

    lines = numbered_lines(spark, paths)
    return lines.select(
        F.col("file").alias("dump_file"),
        F.col("pos").alias("line_no"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("batch_at"),
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The dump at ``path``: a dump-lines table (``parquet``) or text files (``text``)."""
    if fmt == "text":
        return read_text_dump(spark, path)
    return read_dump_lines(spark, path)
