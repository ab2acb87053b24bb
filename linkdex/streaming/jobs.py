"""Structured Streaming versions of the load, count, index and rank jobs.

Shape shared by every job:

* The source is a file stream of dump-line (or query) Parquet files with a
  declared schema.  A re-delivered (dump_file, line_no) is dropped by
  ``dropDuplicates`` on the line key: the only stateful operator, its keys
  live in the state store (RocksDB when the session names no provider), are
  partitioned by the shuffle and checkpointed with the query.
* ``foreachBatch`` writes what a micro-batch adds as its own folder,
  ``<table>/batch_id=<n>``, with overwrite.  A batch replayed after a stop
  rewrites the same folder, so a restart from the checkpoint neither loses
  nor doubles a row's effect.
* Readers combine the per-batch folders: counts, term frequencies and the
  index are sums of deltas, snapshots take the newest row, and of rankings,
  which are written as versions, readers take the newest committed one.

``trigger`` defaults to ``availableNow`` (process what has arrived, then
stop, as a scheduled job); pass ``processing_time`` to run continuously, in
which case the started query is returned without waiting.

Every micro-batch has a fixed cost: its jobs, and a commit of each partition of
the state.  By default one takes whole files up to ``BATCH_BYTES``, so the
number of batches follows the volume that arrives, not the number of files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators import corpus as C
from linkdex.operators import index as I
from linkdex.operators import ingest as IG
from linkdex.operators import rank as RK
from linkdex.operators import ranking as R
from linkdex.operators import search as Q
from linkdex.sources import dump, storage

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Bytes of files that a micro-batch takes when no number of files is given.
BATCH_BYTES = 512 * 1024 * 1024


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large dedupe state off the JVM heap unless a provider is chosen."""
    current = spark.conf.get(_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, ROCKSDB)


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file), a bounded
    number of files or of bytes per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def dump_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, dump.DUMP_LINES_SCHEMA, files_per_trigger)


def unique_lines(stream: DataFrame) -> DataFrame:
    """Drop re-deliveries across all batches (state keyed by the line key)."""
    return stream.dropDuplicates(C.LINE_KEY)


def run(
    df: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``handle`` on each micro-batch; wait when draining available data."""
    _use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``table/batch_id=<n>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch folders of a table, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(table)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed ``batch_id=<n>`` version of a table."""
    ids = []
    for name in storage.list_dirs(spark, table):
        if name.startswith("batch_id=") and storage.committed(spark, f"{table}/{name}"):
            ids.append(int(name.split("=", 1)[1]))
    return f"{table}/batch_id={max(ids)}" if ids else None


# --- ingest ----------------------------------------------------------------------

_ACCEPTED = "dump_file string, line_no bigint, line string, batch_at timestamp, title string"
_QUARANTINE = "dump_file string, line_no bigint, line string, batch_at timestamp, reason string"


def stream_ingest(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append arriving lines to an accepted table and a quarantine table."""
    stream = unique_lines(dump_stream(spark, source, files_per_trigger))
    tagged = stream.select(
        "dump_file", "line_no", "line", "batch_at", T.raw_title("line").alias("title"), IG.reason().alias("reason")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(IG.accepted(batch), f"{out_dir}/accepted", batch_id)
        write_batch(IG.quarantined(batch), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return run(tagged, checkpoint, handle, processing_time)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "accepted") -> DataFrame:
    schema = _ACCEPTED if table == "accepted" else _QUARANTINE
    cols = IG.ACCEPTED_COLUMNS if table == "accepted" else IG.QUARANTINE_COLUMNS
    return read_batches(spark, f"{out_dir}/{table}", schema).select(*cols)


# --- running counts ------------------------------------------------------------------


def stream_count_documents(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per batch, the number of new distinct non-blank lines."""
    keys = unique_lines(dump_stream(spark, source, files_per_trigger).filter(~T.is_blank("line")).select(*C.LINE_KEY))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).cast("long").alias("n")), out_dir, batch_id)

    return run(keys, checkpoint, handle, processing_time)


def read_count(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_batches(spark, out_dir, "n bigint")
    return deltas.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))


def stream_term_frequency(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per batch, term counts per title of the new distinct lines."""
    lines = unique_lines(dump_stream(spark, source, files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(I.term_frequency(batch).select("term", "title", "tf"), out_dir, batch_id)
        batch.unpersist()

    return run(lines, checkpoint, handle, processing_time)


def read_term_frequency(spark: SparkSession, out_dir: str, last_batch: int | None = None) -> DataFrame:
    """Term counts per title over all batches, or those up to ``last_batch``.

    A batch has each term of a title once, so only titles that came in several
    batches have counts to add.  All others are read as they were written.
    """
    deltas = read_batches(spark, out_dir, "term string, title string, tf bigint")
    if last_batch is not None:
        deltas = deltas.filter(F.col("batch_id") <= last_batch)
    titles = deltas.groupBy("title").agg(
        F.count(F.lit(1)).alias("postings"), F.min("batch_id").alias("first"), F.max("batch_id").alias("last")
    )
    again = storage.materialize(spark, titles.filter("first < last").select("title", "postings"), "returning-titles")
    count, postings = again.agg(F.count(F.lit(1)), F.sum("postings")).first()
    deltas = deltas.select("term", "title", "tf")
    if count == 0:
        tf = deltas
    elif count <= S.BROADCAST_MAX_ROWS:
        sent = F.broadcast(again.select("title"))
        added = I.add_counts(deltas.join(sent, "title", "left_semi"), postings)
        tf = deltas.join(sent, "title", "left_anti").select("term", "title", "tf").unionByName(added)
    else:
        tf = I.add_counts(deltas, deltas.count())
    return tf.withColumn("wf", F.lit(1.0) + F.log10("tf"))


def stream_lines_per_batch_hour(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per batch, new distinct non-blank lines and their links per delivery hour.

    Nothing is dropped as late: a line delivered for an old hour adds to that
    hour whenever it arrives.
    """
    lines = unique_lines(dump_stream(spark, source, files_per_trigger).filter(~T.is_blank("line")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(F.date_trunc("hour", "batch_at").alias("hour")).agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.sum(F.size(T.raw_links("line"))).cast("long").alias("links"),
        )
        write_batch(hourly, out_dir, batch_id)

    return run(lines, checkpoint, handle, processing_time)


def read_lines_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_batches(spark, out_dir, "hour timestamp, lines bigint, links bigint")
    return deltas.groupBy("hour").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("links").cast("long").alias("links")
    )


def stream_revisions_per_day(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None, delay: str = "1 day",
) -> StreamingQuery:
    """Daily revision counts by revision time, with a watermark.

    Rows whose revision time is more than ``delay`` behind the largest
    revision time seen so far are dropped as late.  Deduplication includes the
    event time, so its state is evicted behind the watermark too.  Update
    mode emits each day's running count; readers keep the last one.
    """
    revs = IG.revisions(dump_stream(spark, source, files_per_trigger)).select("dump_file", "line_no", "rev_ts")
    counted = (
        revs.withWatermark("rev_ts", delay)
        .dropDuplicates(["dump_file", "line_no", "rev_ts"])
        .groupBy(F.window("rev_ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).cast("long").alias("revisions"))
        .select(F.col("w.start").alias("day"), "revisions")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run(counted, checkpoint, handle, processing_time, output_mode="update")


def read_revisions_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, out_dir, "day timestamp, revisions bigint")
    last = updates.groupBy("day").agg(F.max_by("revisions", "batch_id").alias("revisions"))
    return last.select("day", F.col("revisions").cast("long"))


# --- snapshots, search, refresh ------------------------------------------------------


def stream_latest_revisions(
    spark: SparkSession, source: str, snapshot_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge each batch into the newest-revision snapshot.

    The merge keeps the greatest (rev_ts, rev_id, dump_file, line_no) per
    title, so a late, older revision never replaces a newer one, and a
    replayed batch changes nothing.
    """
    stream = dump_stream(spark, source, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        IG.upsert_batch(spark, batch, snapshot_dir)

    return run(stream, checkpoint, handle, processing_time)


def stream_search_queries(
    spark: SparkSession, queries_source: str, index_path: str, out_dir: str, checkpoint: str,
    files_per_trigger: int | None = None, processing_time: str | None = None, k: int = 10,
) -> StreamingQuery:
    """Answer arriving logged queries against a stored index, k titles each."""
    stream = file_stream(spark, queries_source, dump.SEARCH_QUERIES_SCHEMA, files_per_trigger)
    stream = stream.dropDuplicates(["query_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        index = storage.read_index(spark, index_path)
        write_batch(Q.batch_search(index, batch, k), out_dir, batch_id)

    return run(stream, checkpoint, handle, processing_time)


def read_search_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, "query_id bigint, pos int, title string, score double")
    return rows.select("query_id", "pos", "title", "score")


def stream_link_rank_refresh(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None, k: int = RK.TOP_K,
) -> StreamingQuery:
    """Collect the links of arriving lines and rewrite the raw top-k ranking.

    Each batch is parsed once and adds its link lists to a table.  Ranks
    depend on the whole graph, so they are refreshed once, after a run has
    taken in all that had arrived.  A query that runs on, with
    ``processing_time``, only collects; call ``refresh_link_rank`` on a
    schedule then.
    """
    lines = unique_lines(dump_stream(spark, source, files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.parsed_raw(batch).select("title", "links"), f"{out_dir}/link-lists", batch_id)

    query = run(lines, checkpoint, handle, processing_time)
    if not processing_time:
        refresh_link_rank(spark, out_dir, k)
    return query


def refresh_link_rank(spark: SparkSession, out_dir: str, k: int = RK.TOP_K) -> None:
    """Write the ranking of all link lists collected so far as a new version."""
    newest = latest_version(spark, f"{out_dir}/link-lists")
    if newest is None:
        return
    batch_id = int(newest.rsplit("=", 1)[1])
    parsed = read_batches(spark, f"{out_dir}/link-lists", "title string, links array<string>")
    problem = RK.parsed_problem(spark, parsed.filter(F.col("batch_id") <= batch_id))
    ranks = RK.run_rounds(spark, problem, S.scratch_dir(spark, "rank-refresh"), keep_every=5)
    top = R.top_k(ranks.select(F.col("node").alias("title"), F.col("rank").alias("score")), k)
    write_batch(top, f"{out_dir}/ranking", batch_id)


def read_latest_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    path = latest_version(spark, f"{out_dir}/ranking")
    if path is None:
        return spark.createDataFrame([], "title string, score double")
    return R.sort_by_score(spark.read.parquet(path))


def stream_index_refresh(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the stored index equal to the index of every line seen so far.

    Every weight depends on the growing N and on its term's df, so the index
    is stored as term frequencies and line counts, to which a batch only adds
    its own; ``read_latest_index`` applies the weights.  The count is written
    last and marks the batch as complete.
    """
    lines = unique_lines(dump_stream(spark, source, files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(I.term_frequency(batch).select("term", "title", "tf"), f"{out_dir}/tf", batch_id)
        write_batch(C.count_documents(batch), f"{out_dir}/n", batch_id)
        batch.unpersist()

    return run(lines, checkpoint, handle, processing_time)


def read_latest_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weighted index of all complete batches: (term, title, tfidf)."""
    if latest_version(spark, f"{out_dir}/n") is None:
        return spark.createDataFrame([], storage.INDEX_SCHEMA)
    counted = read_batches(spark, f"{out_dir}/n", "n bigint")
    n, last = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.max("batch_id")).first()
    tf = storage.materialize(spark, read_term_frequency(spark, f"{out_dir}/tf", last), "term-frequency")
    return I.tfidf_weights(tf, n)
