"""Link changes between revisions, against plain Python."""

from __future__ import annotations

import datetime
import random
import re

import duckdb
import pytest

from linkdex.operators.link_history import link_history
from tests.conftest import assert_same_rows, lines_df
from tests.test_link_graph import links, revision


def model(rows):
    """Changes of a list of distinct (dump_file, line_no, line)."""
    titles = {}
    for file, number, line in rows:
        title = re.search(r"(?s)<title.*?>(.*?)</title>", line or "")
        rev = re.search(r"(?s)<revision>.*?<id>(.*?)</id>", line or "")
        stamp = re.search(r"(?s)<timestamp>(.*?)</timestamp>", line or "")
        if title and rev and stamp:
            at = datetime.datetime.strptime(stamp[1], "%Y-%m-%dT%H:%M:%SZ")
            titles.setdefault(title[1], []).append((at, int(rev[1]), file, number, set(links(line))))
    for title, revisions in titles.items():
        before = set()
        for at, rev, file, number, now in sorted(revisions, key=lambda r: r[:4]):
            for change, found in (("added", now - before), ("removed", before - now)):
                yield from ((title, rev, at, file, number, link, change) for link in found)
            before = now


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/dump_lines.parquet"
    rows = duckdb.sql(f"SELECT DISTINCT dump_file, line_no, line FROM '{path}'").fetchall()
    assert_same_rows(link_history(spark.read.parquet(path)).collect(), model(rows))


def test_a_title_spread_over_many_ranges(spark):
    """Links made up for the test; most revisions belong to one title."""
    r = random.Random(5)
    lines = [
        revision("Busy" if r.random() < 0.9 else "Other", "".join(f"[[{x}]]" for x in r.choices("abcdef", k=r.randint(0, 5))), i, r.randint(1, 28))
        for i in range(300)
    ]
    got = link_history(lines_df(spark, lines + lines[:20]).withColumn("line_no", _first_copy(300)), parts=12).collect()
    assert_same_rows(got, model([("f", i + 1, line) for i, line in enumerate(lines)]))


def _first_copy(n: int):
    from pyspark.sql import functions as F

    return (F.col("line_no") - 1) % n + 1
