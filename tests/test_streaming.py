"""Streaming jobs fed file by file, stopped and restarted from their
checkpoints, end equal to the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import corpus as C
from linkdex.operators import index as I
from linkdex.operators import ingest as IG
from linkdex.operators import rank as RK
from linkdex.operators import ranking as R
from linkdex.sources import dump
from linkdex.streaming import jobs as ST
from tests.conftest import assert_same_rows


def landing(spark, data_dir):
    """The small dump split into files; the last file re-delivers lines."""
    src = dump.read_dump_lines(spark, f"{data_dir}/sf0.001/dump_lines.parquet")
    folder = S.scratch_dir(spark, "landing")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
    redelivered = src.orderBy("dump_file", "line_no").limit(20)
    return src, folder, parts, redelivered


def test_streams_restart_without_loss_or_doubles(spark, data_dir):
    src = dump.read_dump_lines(spark, f"{data_dir}/sf0.001/dump_lines.parquet")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    redelivered = src.orderBy("dump_file", "line_no").limit(20)
    out = S.scratch_dir(spark, "stream-out")
    ck = {k: f"{out}/ck-{k}" for k in ("ingest", "count", "tf")}
    # First run sees two files, then stops.
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(f"{out}/in")
    ST.stream_ingest(spark, f"{out}/in", f"{out}/ingest", ck["ingest"], files_per_trigger=1)
    ST.stream_count_documents(spark, f"{out}/in", f"{out}/count", ck["count"], files_per_trigger=1)
    ST.stream_term_frequency(spark, f"{out}/in", f"{out}/tf", ck["tf"], files_per_trigger=1)
    # More files arrive, one holding re-delivered lines; the jobs restart.
    parts[2].coalesce(1).write.mode("append").parquet(f"{out}/in")
    redelivered.coalesce(1).write.mode("append").parquet(f"{out}/in")
    ST.stream_ingest(spark, f"{out}/in", f"{out}/ingest", ck["ingest"], files_per_trigger=1)
    ST.stream_count_documents(spark, f"{out}/in", f"{out}/count", ck["count"], files_per_trigger=1)
    ST.stream_term_frequency(spark, f"{out}/in", f"{out}/tf", ck["tf"], files_per_trigger=1)
    # A restart with nothing new changes nothing.
    ST.stream_count_documents(spark, f"{out}/in", f"{out}/count", ck["count"], files_per_trigger=1)

    accepted, quarantined = IG.ingest(src)
    assert_same_rows(ST.read_ingested(spark, f"{out}/ingest").collect(), accepted.collect())
    assert_same_rows(ST.read_ingested(spark, f"{out}/ingest", "quarantine").collect(), quarantined.collect())
    assert ST.read_count(spark, f"{out}/count").first()["n"] == C.count_documents(src).first()["n"]
    assert_same_rows(ST.read_term_frequency(spark, f"{out}/tf").collect(), I.term_frequency(src).collect())


def test_index_refresh_follows_growing_n(spark, data_dir):
    src, folder, _, redelivered = landing(spark, data_dir)
    out = S.scratch_dir(spark, "stream-index")
    redelivered.coalesce(1).write.mode("append").parquet(folder)
    ST.stream_index_refresh(spark, folder, out, f"{out}/ck", files_per_trigger=1)
    assert_same_rows(ST.read_latest_index(spark, out).collect(), I.build_index(src).collect())


def test_only_titles_of_several_batches_are_added_up(spark, monkeypatch):
    # Made-up counts: title A came in two batches, the others in one.
    batches = [
        [("dog", "A", 1), ("cat", "A", 2), ("dog", "B", 1)],
        [("dog", "A", 3), ("fish", "A", 1), ("dog", "", 5), ("", "C", 1)],
        [],
    ]
    out = S.scratch_dir(spark, "stream-tf-batches")
    for n, rows in enumerate(batches):
        ST.write_batch(spark.createDataFrame(rows, "term string, title string, tf bigint"), out, n)
    moved, add = [], I.add_counts

    def counted(tf, postings):
        moved.append(sorted(r.title for r in tf.collect()))
        assert len(moved[-1]) == postings
        return add(tf, postings)

    def read(last_batch=None):
        return sorted((r.term, r.title, r.tf) for r in ST.read_term_frequency(spark, out, last_batch).collect())

    monkeypatch.setattr(I, "add_counts", counted)
    total = [("", "C", 1), ("cat", "A", 2), ("dog", "", 5), ("dog", "A", 4), ("dog", "B", 1), ("fish", "A", 1)]
    assert read() == total and moved == [["A"] * 4]
    assert read(last_batch=0) == sorted(batches[0]) and len(moved) == 1
    monkeypatch.setattr(S, "BROADCAST_MAX_ROWS", 0)
    assert read() == total and len(moved[-1]) == 7


def test_counts_are_added_after_the_shuffle(spark):
    tf = spark.createDataFrame([("dog", "A", 1), ("dog", "A", 2)], "term string, title string, tf bigint")
    added = I.add_counts(tf, 2)
    plan = added._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "sum(" not in plan[plan.index("Exchange") :]
    assert [tuple(r) for r in added.collect()] == [("dog", "A", 3)]


def test_rank_refresh_after_restart(spark, data_dir):
    src, folder, _, redelivered = landing(spark, data_dir)
    out = S.scratch_dir(spark, "stream-rank")
    ST.stream_link_rank_refresh(spark, folder, out, f"{out}/ck", files_per_trigger=1, k=5)
    redelivered.coalesce(1).write.mode("append").parquet(folder)
    ST.stream_link_rank_refresh(spark, folder, out, f"{out}/ck", files_per_trigger=1, k=50)
    ranks = RK.link_rank(spark, src, "raw").withColumnsRenamed({"node": "title", "rank": "score"})
    assert_same_rows(ST.read_latest_ranking(spark, out).collect(), R.top_k(ranks, 50).collect())


def test_late_revisions_are_dropped(spark):
    out = S.scratch_dir(spark, "stream-daily")

    def deliver(*revisions):
        # Made-up lines for the test.
        text = "<page><title>T</title><revision><id>{0}</id><timestamp>{1}T12:00:00Z</timestamp></revision></page>"
        rows = [("f", n, text.format(n, day), None) for n, day in revisions]
        lines = spark.createDataFrame(rows, "dump_file string, line_no bigint, line string, batch_at timestamp")
        lines.coalesce(1).write.mode("append").parquet(f"{out}/in")
        ST.stream_revisions_per_day(spark, f"{out}/in", f"{out}/daily", f"{out}/ck")

    deliver((1, "2024-01-01"), (2, "2024-01-10"))
    deliver((3, "2024-01-02"), (4, "2024-01-10"), (4, "2024-01-10"), (5, "2024-01-11"))
    days = ST.read_revisions_per_day(spark, f"{out}/daily").select(F.dayofmonth("day").alias("day"), "revisions")
    assert {r.day: r.revisions for r in days.collect()} == {1: 1, 10: 2, 11: 1}


def test_latest_revisions_stream(spark, data_dir):
    src, folder, _, _ = landing(spark, data_dir)
    out = S.scratch_dir(spark, "stream-snap")
    ST.stream_latest_revisions(spark, folder, out, f"{out}/ck", files_per_trigger=1)
    assert_same_rows(IG.read_snapshot(spark, out).collect(), IG.newest_revisions(src).collect())
