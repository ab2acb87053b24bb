"""Loading dumps: deduplication, quarantine, manifest checks, incremental
loads and the newest-revision snapshot.

A delivered row is *accepted* when its line is non-blank and has a raw title;
otherwise it is quarantined as 'blank' or 'no_title'.  Re-delivered copies of
a (dump_file, line_no) are kept once.  Reasons are computed map-side, so the
deduplicating shuffle carries each row once and nothing else.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators.corpus import LINE_KEY
from linkdex.sources import dump, storage

ACCEPTED_COLUMNS = ["dump_file", "line_no", "line", "batch_at", "title"]
QUARANTINE_COLUMNS = ["dump_file", "line_no", "line", "batch_at", "reason"]


def reason(line: str = "line") -> F.Column:
    """'blank', 'no_title', or null for an acceptable line."""
    return F.when(T.is_blank(line), F.lit("blank")).when(T.raw_title(line).isNull(), F.lit("no_title"))


def classify(dump_lines: DataFrame) -> DataFrame:
    """Distinct lines with their raw title and rejection reason (null if accepted)."""
    tagged = dump_lines.select(
        "dump_file", "line_no", "line", "batch_at", T.raw_title("line").alias("title"), reason().alias("reason")
    )
    return tagged.dropDuplicates(LINE_KEY)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest(dump_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) tables of a delivery."""
    c = classify(dump_lines)
    return accepted(c), quarantined(c)


def ingest_job(spark: SparkSession, input_path: str, accepted_path: str, quarantine_path: str) -> None:
    """Read delivered lines with their declared schema, drop re-deliveries and
    write accepted and quarantined lines as two tables.

    The classified rows are persisted so both writes share one scan and one
    deduplicating shuffle.
    """
    c = classify(dump.read_dump_lines(spark, input_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted(c).write.mode("overwrite").parquet(accepted_path)
        quarantined(c).write.mode("overwrite").parquet(quarantine_path)
    finally:
        c.unpersist()


def _per_key(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, copies, reason): one row per delivered line key."""
    keyed = dump_lines.select(*LINE_KEY, reason().alias("reason"))
    return keyed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason")
    )


def quarantine_report(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, reason, lines) for 'blank', 'no_title' and 'repeat' rows."""
    per_file = _per_key(dump_lines).groupBy("dump_file").agg(
        F.count_if(F.col("reason") == "blank").cast("long").alias("blank"),
        F.count_if(F.col("reason") == "no_title").cast("long").alias("no_title"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeat"),
    )
    rows = per_file.select(
        "dump_file",
        F.explode(
            F.array(
                F.struct(F.lit("blank").alias("reason"), F.col("blank").alias("lines")),
                F.struct(F.lit("no_title").alias("reason"), F.col("no_title").alias("lines")),
                F.struct(F.lit("repeat").alias("reason"), F.col("repeat").alias("lines")),
            )
        ).alias("r"),
    ).select("dump_file", "r.reason", "r.lines")
    return rows.filter(F.col("lines") > 0)


def manifest_reconcile(manifest: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Per dump file: declared and delivered lines, repeats, last line and a status."""
    delivered = _per_key(dump_lines).groupBy("dump_file").agg(
        F.count(F.lit(1)).cast("long").alias("lines_delivered"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeat_rows"),
        F.max("line_no").cast("long").alias("max_line_no"),
    )
    listed = manifest.select("dump_file", "lines_declared", F.lit(True).alias("listed"))
    both = listed.join(delivered, "dump_file", "full_outer")
    got = F.coalesce("lines_delivered", F.lit(0))
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(got == 0, "missing")
        .when(got < F.col("lines_declared"), "short")
        .when(got > F.col("lines_declared"), "over")
        .otherwise("ok")
    )
    return both.select(
        "dump_file",
        F.col("lines_declared").cast("long"),
        got.cast("long").alias("lines_delivered"),
        F.coalesce("repeat_rows", F.lit(0)).cast("long").alias("repeat_rows"),
        "max_line_no",
        status.alias("status"),
    )


# --- incremental loads -----------------------------------------------------------


def load_new_dump_files(
    spark: SparkSession,
    dump_lines: DataFrame,
    state_dir: str,
    max_files: int | None = None,
    lines_per_task: int = 50_000,
) -> int:
    """One run of an incremental load; returns how many files it loaded.

    Files already in the load log are skipped.  The run's file list is
    written first as a small table under the state folder; the new files'
    accepted and quarantined lines are then written as partitions of the two
    tables with dynamic partition overwrite, and last the files are appended
    to the log.  A run stopped before logging is redone by the next run and
    overwrites the same partitions, so a file is never doubled; the
    partitions of one run are committed together by the write job.
    ``max_files`` bounds one run, and one task writes at most
    ``lines_per_task`` consecutive lines of a file.  File lists stay DataFrames: nothing about
    the files passes through the driver.
    """
    log_path = f"{state_dir}/loaded_files"
    delivered = dump_lines.select("dump_file").distinct()
    if storage.exists(spark, log_path):
        done = spark.read.schema("dump_file string, loaded_at timestamp").parquet(log_path)
        delivered = delivered.join(done, "dump_file", "left_anti")
    todo = delivered
    if max_files is not None:
        todo = todo.orderBy("dump_file").limit(max_files)
    run_path = f"{state_dir}/runs/{uuid.uuid4().hex}"
    todo.write.parquet(run_path)
    files = spark.read.parquet(run_path)
    count = files.count()
    if count == 0:
        return 0
    batch = classify(dump_lines.join(S.broadcast_if_small(files), "dump_file", "left_semi"))
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, rows in (("accepted", accepted(batch)), ("quarantine", quarantined(batch))):
            (
                rows.repartition("dump_file", F.floor(F.col("line_no") / lines_per_task))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dump_file")
                .parquet(f"{state_dir}/{table}")
            )
    finally:
        batch.unpersist()
    files.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(log_path)
    return count


def read_loaded(spark: SparkSession, state_dir: str, table: str = "accepted") -> DataFrame:
    """The accepted (or quarantine) table an incremental load has built.

    Files that a stopped load has not logged yet don't show, so a file is
    either there whole or not at all.
    """
    cols = ACCEPTED_COLUMNS if table == "accepted" else QUARANTINE_COLUMNS
    last = "title string" if table == "accepted" else "reason string"
    schema = f"line_no bigint, line string, batch_at timestamp, {last}, dump_file string"
    log_path = f"{state_dir}/loaded_files"
    if not storage.exists(spark, log_path):
        return spark.createDataFrame([], schema).select(*cols)
    done = spark.read.schema("dump_file string").parquet(log_path).distinct()
    rows = spark.read.schema(schema).parquet(f"{state_dir}/{table}")
    return rows.join(S.broadcast_if_small(done), "dump_file", "left_semi").select(*cols)


# --- newest revision per title -------------------------------------------------

_REV_ID = r"(?s)<revision>.*?<id>(.*?)</id>"
_REV_TS = r"(?s)<timestamp>(.*?)</timestamp>"
SNAPSHOT_COLUMNS = ["title", "rev_id", "rev_ts", "dump_file", "line_no", "line"]

# What makes a revision newer, in this order.  The hash stands for the text, so
# that revisions can be compared without it.
NEWER = ["rev_ts", "rev_id", "dump_file", "line_no", "line_hash"]
_STORED = "title string, rev_id bigint, rev_ts timestamp, dump_file string, line_no bigint, line string, line_hash bigint"


def revisions(dump_lines: DataFrame, **parsed: Column) -> DataFrame:
    """(title, rev_ts, rev_id, dump_file, line_no, line_hash) of accepted lines,
    and a column for each expression on the line in ``parsed``.

    Timestamps are UTC.  Lines lacking an id or a timestamp are skipped.
    Copies are not removed: taking the newest revision is idempotent, so they
    cannot change the result.
    """
    rows = dump_lines.filter(~T.is_blank("line")).select(
        T.raw_title("line").alias("title"),
        F.regexp_replace(T.first_match("line", _REV_ID), r"[^0-9]", "").alias("id_digits"),
        F.try_to_timestamp(T.first_match("line", _REV_TS), F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("rev_ts"),
        "dump_file",
        "line_no",
        F.xxhash64("line").alias("line_hash"),
        *(column.alias(name) for name, column in parsed.items()),
    )
    rows = rows.withColumn(
        "rev_id", F.when(F.length("id_digits") > 0, F.expr("try_cast(id_digits AS BIGINT)"))
    )
    return rows.filter(
        F.col("title").isNotNull() & F.col("rev_id").isNotNull() & F.col("rev_ts").isNotNull()
    ).select("title", *NEWER, *parsed)


def newest_per_title(rows: DataFrame) -> DataFrame:
    """(title, newest): the greatest revision of each title, without its text.

    ``max`` of a struct is combined map-side, so a title with a large share of
    all revisions sends one candidate per task to the shuffle.
    """
    return rows.groupBy("title").agg(F.max(F.struct(*NEWER)).alias("newest"))


def with_text(newest: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """``newest_per_title`` rows with the line they came from.

    Where few titles are asked for, their list is broadcast and no other text
    leaves its scan.
    """
    stored = storage.materialize(newest.sparkSession, newest, "newest-revisions")
    lines = dump_lines.select("dump_file", "line_no", "line", F.xxhash64("line").alias("line_hash"))
    same = [F.col(c).eqNullSafe(F.col(f"newest.{c}")) for c in ("dump_file", "line_no", "line_hash")]
    found = lines.join(S.broadcast_if_small(stored), same).select(
        "title", "newest.rev_id", "newest.rev_ts", "dump_file", "line_no", "line", "line_hash"
    )
    # A line that was delivered more than once is found more than once.
    copy = F.row_number().over(Window.partitionBy("title").orderBy("line_hash"))
    return found.withColumn("copy", copy).filter("copy = 1").drop("copy")


def newest_revisions(dump_lines: DataFrame) -> DataFrame:
    """One row per title: the line with the greatest (rev_ts, rev_id, dump_file, line_no)."""
    return with_text(newest_per_title(revisions(dump_lines)), dump_lines).select(*SNAPSHOT_COLUMNS)


def _merges(spark: SparkSession, snapshot_dir: str) -> list[str]:
    names = sorted(d for d in storage.list_dirs(spark, snapshot_dir) if d.startswith("merge="))
    return [d for d in names if storage.committed(spark, f"{snapshot_dir}/{d}")]


def _read_merges(spark: SparkSession, snapshot_dir: str, merges: list[str]) -> DataFrame:
    reader = spark.read.schema(f"{_STORED}, merge int").option("basePath", snapshot_dir)
    return reader.parquet(*(f"{snapshot_dir}/{m}" for m in merges))


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame | None:
    """The newest revision of every title, or None before the first merge.

    A merge stores only rows newer than all before it, so of a title's rows the
    one of the last merge counts.  Finding the outdated ones takes titles only.
    To drop them from storage, write the result to a new folder.
    """
    merges = _merges(spark, snapshot_dir)
    if not merges:
        return None
    rows = _read_merges(spark, snapshot_dir, merges)
    if len(merges) > 1:
        last = F.max("merge").over(Window.partitionBy("title"))
        outdated = rows.select("title", "merge", last.alias("last")).filter("merge < last").select("title", "merge")
        outdated = storage.materialize(spark, outdated, "outdated-revisions")
        rows = rows.join(S.broadcast_if_small(outdated), ["title", "merge"], "left_anti")
    return rows.select(*SNAPSHOT_COLUMNS)


def upsert_batch(spark: SparkSession, batch_lines: DataFrame, snapshot_dir: str) -> None:
    """Merge a delivery batch into the snapshot table at ``snapshot_dir``.

    The merge adds a folder with those revisions that are newer than what the
    table holds, and rewrites nothing; of the table it reads all but the text.
    Batches may come in any order; one that comes again adds no row.  Readers
    skip the folder of a merge cut short, and the next merge replaces it.
    """
    merges = _merges(spark, snapshot_dir)
    newest = newest_per_title(revisions(batch_lines))
    if merges:
        held = newest_per_title(_read_merges(spark, snapshot_dir, merges)).withColumnRenamed("newest", "held")
        newest = newest.join(held, "title", "left").filter("held IS NULL OR newest > held").drop("held")
    number = int(merges[-1].split("=")[1]) + 1 if merges else 1
    with_text(newest, batch_lines).write.mode("overwrite").parquet(f"{snapshot_dir}/merge={number:08d}")


def snapshot_lines(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows in the dump-lines layout, for the rank and index jobs."""
    return snapshot.select(
        "dump_file", "line_no", "line", F.lit(None).cast("timestamp").alias("batch_at")
    )
