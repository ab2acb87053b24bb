"""Shared fixtures: one local Spark session per test run and small tables
built by the tests themselves."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def run_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(run_dir):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linkdex-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{run_dir}/warehouse")
        .config("spark.checkpoint.dir", f"{run_dir}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def page(title: str, body: str) -> str:
    """A dump line holding one page: literal title and a text element."""
    return f"<title>{title}</title><text>{body}</text>"


def lines_df(spark, lines, dump_file: str = "f"):
    """A dump-lines table from a list of line strings (None for a null line)."""
    ts = datetime.datetime(2025, 1, 1)
    rows = [(dump_file, i + 1, line, ts) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dump_file string, line_no bigint, line string, batch_at timestamp")


def as_dict(df, key: str = "node", value: str = "rank") -> dict:
    return {r[key]: r[value] for r in df.collect()}


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, round(x, 6)) if isinstance(x, float) else (1, "") if x is None else (2, str(x)) for x in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    """Rows equal as a multiset (or in order), doubles within ``rel``."""
    a = [_norm(tuple(r)) for r in actual]
    e = [_norm(tuple(r)) for r in expected]
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"{str(x)[:300]} != {str(y)[:300]}"
