"""Resumed runs, partly loaded files, tie order and line breaks in text files."""

import pytest

from linkdex import session as S
from linkdex.operators import ingest as IG
from linkdex.plans import jobs
from tests.conftest import lines_df, page


@pytest.fixture(scope="module")
def dump_path(spark):
    path = S.scratch_dir(spark, "small-dump")
    lines_df(spark, [page("A", "[[B]] [[C]]"), page("B", "[[A]]"), page("C", "[[A]] [[B]]")]).write.parquet(path)
    return path


def test_resuming_on_changed_input_is_refused(spark, dump_path):
    state, out, other = (S.scratch_dir(spark, n) for n in ("state", "out", "other-dump"))
    jobs.link_rank_raw_job(spark, dump_path, out, rounds=1, state_dir=state)
    lines_df(spark, [page("A", "[[B]]")]).write.parquet(other)
    with pytest.raises(ValueError, match="another run"):
        jobs.link_rank_raw_job(spark, other, out, state_dir=state)


def test_files_without_a_log_entry_do_not_show(spark):
    state = S.scratch_dir(spark, "load")
    first = lines_df(spark, [page(f"T{i}", "x") for i in range(40)], "f1")
    assert IG.read_loaded(spark, state).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows meet in one task
    try:
        IG.load_new_dump_files(spark, first, state, lines_per_task=5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{state}/accepted").selectExpr("_metadata.file_path").distinct().count()
    assert files > 1  # several tasks have written the one dump file
    # What a load leaves when it stops between its tables and its log.
    spark.read.parquet(f"{state}/accepted").drop("dump_file").write.parquet(f"{state}/accepted/dump_file=f2")
    assert {r["dump_file"] for r in IG.read_loaded(spark, state).collect()} == {"f1"}


ODD_NAMES = ["a\nb", "a\r\nb", "\\n", "\\\\n\n", "tab\there", "\\", "plain"]
