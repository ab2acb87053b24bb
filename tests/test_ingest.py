"""Loading: quarantine reasons, manifest status, incremental loads that
survive a stop, and the newest-revision snapshot."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import ingest as IG
from linkdex.sources import dump
from tests.conftest import assert_same_rows

TS = datetime.datetime(2025, 1, 1)


def rev(title, rev_id, ts):
    return f"<page><title>{title}</title><revision><id>{rev_id}</id><timestamp>{ts}</timestamp><text>x</text></revision></page>"


# Made-up deliveries for the test: copies, blanks, an untitled line, revisions.
ROWS = [
    ("f1", 1, rev("A", 1, "2024-01-01T00:00:00Z"), TS),
    ("f1", 1, rev("A", 1, "2024-01-01T00:00:00Z"), TS),  # re-delivered copy
    ("f1", 2, "", TS),
    ("f1", 3, None, TS),
    ("f1", 4, "continuation [[X]]", TS),
    ("f2", 1, rev("A", 2, "2024-02-01T00:00:00Z"), TS),
    ("f2", 2, rev("B", 7, "2024-03-01T00:00:00Z"), TS),
    ("f2", 3, rev("B", 5, "2024-03-01T00:00:00Z"), TS),  # same time, smaller id
    ("f3", 1, rev("C", 1, "not a time"), TS),
]
SCHEMA = "dump_file string, line_no bigint, line string, batch_at timestamp"


def test_ingest_and_report(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    acc, quar = IG.ingest(df)
    assert sorted((r.dump_file, r.line_no) for r in acc.collect()) == [("f1", 1), ("f2", 1), ("f2", 2), ("f2", 3), ("f3", 1)]
    assert sorted((r.line_no, r.reason) for r in quar.collect()) == [(2, "blank"), (3, "blank"), (4, "no_title")]
    report = {(r.dump_file, r.reason): r.lines for r in IG.quarantine_report(df).collect()}
    assert report == {("f1", "blank"): 2, ("f1", "no_title"): 1, ("f1", "repeat"): 1}


def test_manifest_status(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    manifest = spark.createDataFrame(
        [("f1", 4), ("f2", 5), ("f4", 3), ("f3", 1)], "dump_file string, lines_declared bigint"
    )
    got = {r.dump_file: (r.lines_delivered, r.repeat_rows, r.status) for r in IG.manifest_reconcile(manifest, df).collect()}
    assert got == {"f1": (4, 1, "ok"), "f2": (3, 0, "short"), "f3": (1, 0, "ok"), "f4": (0, 0, "missing")}
    short = manifest.filter(F.col("dump_file") != "f2")
    got = {r.dump_file: r.status for r in IG.manifest_reconcile(short, df).collect()}
    assert got["f2"] == "unlisted"


def test_incremental_load_survives_stop(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    state = S.scratch_dir(spark, "load")
    assert IG.load_new_dump_files(spark, df, state, max_files=1) == 1
    assert {r.dump_file for r in IG.read_loaded(spark, state).collect()} == {"f1"}
    # A stopped run: f2's partitions written, but the run did not log them.
    stopped = S.scratch_dir(spark, "load-stopped")
    IG.load_new_dump_files(spark, df.filter("dump_file = 'f2'"), stopped)
    spark.read.parquet(f"{stopped}/accepted").write.mode("append").partitionBy("dump_file").parquet(
        f"{state}/accepted"
    )
    while IG.load_new_dump_files(spark, df, state, max_files=1):
        pass
    assert IG.load_new_dump_files(spark, df, state) == 0
    full, _ = IG.ingest(df)
    assert_same_rows(IG.read_loaded(spark, state).collect(), full.collect())


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = IG.newest_revisions(df).collect()
    assert {r.title: r.rev_id for r in once} == {"A": 2, "B": 7}
    snap = S.scratch_dir(spark, "snap")
    IG.upsert_batch(spark, df.filter("dump_file = 'f2'"), snap)
    IG.upsert_batch(spark, df.filter("dump_file = 'f1'"), snap)
    IG.upsert_batch(spark, df.filter("dump_file = 'f2'"), snap)
    assert_same_rows(IG.read_snapshot(spark, snap).collect(), once)


def test_snapshot_merge_stores_only_newer_revisions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    # A newer revision of one title, delivered twice, in a file without a name.
    late = spark.createDataFrame([(None, 1, rev("A", 3, "2024-05-01T00:00:00Z"), TS)] * 2, SCHEMA)
    snap = S.scratch_dir(spark, "snap-growth")
    for batch in (df.filter("dump_file = 'f1'"), df, df, late):
        IG.upsert_batch(spark, batch, snap)
    stored = spark.read.parquet(snap).groupBy("merge").count().collect()
    assert {r["merge"]: r["count"] for r in stored} == {1: 1, 2: 2, 4: 1}
    assert {r.title: r.rev_id for r in IG.read_snapshot(spark, snap).collect()} == {"A": 3, "B": 7}


def test_newest_revisions_are_chosen_without_their_text(spark, data_dir):
    lines = dump.read_dump_lines(spark, f"{data_dir}/sf0.001/dump_lines.parquet")
    snap = S.scratch_dir(spark, "snap-plan")
    IG.upsert_batch(spark, lines, snap)
    IG.upsert_batch(spark, lines, snap)
    chosen = IG.newest_per_title(IG.revisions(lines))
    for df in (chosen, IG.newest_revisions(lines), IG.read_snapshot(spark, snap)):
        steps = df._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not [s for s in steps if "Aggregate" in s and re.search(r"\bline#", s)]
