"""Iterative link-based ranking in two dialects.

Both dialects run the same loop::

    r0(t)    = seed of title t
    ri+1(v)  = (1 - d) + d * sum over sources u of ri(u) * w(u, v)

where ``w(u, v)`` sums ``1 / out_degree`` over the link occurrences u -> v of
u's records.  Nothing is normalised, dangling mass is lost, and a node that
receives nothing gets ``1 - d``.

``raw`` dialect: N = non-blank lines; a title on m lines seeds m/N; every
record of a title spreads the title's full rank.  ``clean`` dialect: N =
distinct trimmed titles; every record seeds 1/N in round 1; later rounds use
only each title's greatest link list.

Physical plan per round, designed for large graphs:

* The weight table is built once, pre-aggregated per (src, dst), hash
  partitioned on (src, salt) and checkpointed.  Rounds never reshuffle it.
* Ranks (one row per node) are the only table shuffled to meet the edges.
  Sources owning more weight rows than one task should hold are salted: their
  edges are spread over buckets by a hash of dst, and their rank row is
  replicated once per bucket.  The hot list is broadcast and bounded.
* Contributions are summed per target with partial aggregation, so a hub
  target is combined map-side before the shuffle.
* Nodes that no weight row reaches are known up front; they are appended
  with ``1 - d`` instead of joining the node table every round.
* Every round's ranks are written as a table in the run's state folder and
  read back, which cuts lineage and lets a stopped run resume after the last
  completed round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.functions import text as T
from linkdex.operators import corpus as C
from linkdex.operators import graph as G
from linkdex.sources import storage

DAMPING = 0.85
ROUNDS = 10
TOP_K = 100

# Weight rows per partition of the cached edge table (about 100 MB of rows).
EDGE_ROWS_PER_PARTITION = 2_000_000


@dataclass
class Weights:
    """Pre-aggregated, salted, co-partitioned weights of one round kind."""

    table: DataFrame  # src, salt, dst, w
    hot: DataFrame | None  # src, buckets (broadcast); None when no source is hot
    silent: DataFrame  # node: nodes that receive no weight
    partitions: int


@dataclass
class RankProblem:
    """Everything a run of the loop needs."""

    seed: DataFrame  # node, rank
    first: Weights  # weights of round 1
    later: Weights  # weights of rounds 2..n


def occurrence_weights(records: DataFrame) -> DataFrame:
    """(src, dst, w): w sums 1/out_degree over the link occurrences src -> dst."""
    occ = records.filter(F.size("links") > 0).select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.lit(1.0) / F.size("links")).alias("w"),
    )
    return occ.groupBy("src", "dst").agg(F.sum("w").alias("w"))


def prepare_weights(
    spark: SparkSession,
    weights: DataFrame,
    nodes: DataFrame,
    bucket_rows: int = S.HOT_KEY_ROWS,
) -> Weights:
    """Salt, partition and checkpoint a weight table; find its silent nodes."""
    # Cache the pre-aggregated weights once: the hot-key check, the
    # partitioned table and the silent-node set all read them.
    weights = weights.persist(StorageLevel.MEMORY_AND_DISK)
    # The edge table's partition count follows its size (an explicit
    # repartition is not coalesced by AQE), never below the cluster's cores.
    rows = weights.count()
    p = max(spark.sparkContext.defaultParallelism, math.ceil(rows / EDGE_ROWS_PER_PARTITION))
    per_src = weights.groupBy("src").agg(F.count(F.lit(1)).alias("rows"))
    hot = S.hot_keys(per_src, "src", "rows", bucket_rows=bucket_rows)
    # Without hot sources there is no salt column at all: a constant salt
    # would be folded out of the join keys and break the co-partitioning.
    keys = ["src", "salt"] if hot is not None else ["src"]
    salted = S.salt_big_side(weights, "src", hot, spread=["dst"]) if hot is not None else weights
    # Persisted, not checkpointed: a cached plan keeps its hash partitioning,
    # which lets every round join without moving the edges.  Its lineage is
    # short (a stored table), so a lost block is rebuilt cheaply.
    table = salted.repartition(p, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    table.count()
    targets = weights.select(F.col("dst").alias("node")).distinct()
    silent = storage.materialize(spark, nodes.join(targets, "node", "left_anti"), "silent-nodes")
    weights.unpersist()
    return Weights(table=table, hot=hot, silent=silent, partitions=p)


def along_edges(nodes: DataFrame, weights: Weights) -> DataFrame:
    """Every edge that leaves one of ``nodes``, with the node's columns.

    Only the nodes are shuffled; the edges stay where they are.
    """
    r = nodes.withColumnRenamed("node", "src")
    keys = ["src"]
    if weights.hot is not None:
        r = S.salt_small_side(r, "src", weights.hot)
        keys = ["src", "salt"]
    r = r.repartition(weights.partitions, *keys)
    # Both sides are hash partitioned alike, so a shuffle-hash join built on
    # the nodes needs no exchange and no sort of the edges.
    return weights.table.join(r.hint("shuffle_hash"), keys)


def propagate(ranks: DataFrame, weights: Weights, damping: float = DAMPING) -> DataFrame:
    """One round: every node's new rank from the ranks of its sources."""
    shares = along_edges(ranks, weights).select("dst", (F.col("rank") * F.col("w")).alias("share"))
    received = shares.groupBy("dst").agg(F.sum("share").alias("s"))
    updated = received.select(
        F.col("dst").alias("node"), (F.col("s") * damping + (1.0 - damping)).alias("rank")
    )
    quiet = weights.silent.select("node", F.lit(1.0 - damping).alias("rank"))
    return updated.unionByName(quiet)


def raw_seed(parsed: DataFrame) -> DataFrame:
    """m/N for every title, from one row per non-blank line."""
    n = parsed.count()
    per_title = parsed.filter(F.col("title").isNotNull()).groupBy(F.col("title").alias("node"))
    return per_title.agg((F.count(F.lit(1)) / F.lit(float(n))).alias("rank"))


def clean_seed(parsed: DataFrame) -> DataFrame:
    """1/N for every title with links, from (title, linked) rows."""
    titles = parsed.filter(F.col("title").isNotNull())
    n = titles.select("title").distinct().count()
    rank = F.lit(1.0) / F.lit(float(n)) if n else F.lit(None).cast("double")
    return titles.filter("linked").select(F.col("title").alias("node")).distinct().withColumn("rank", rank)


def raw_problem(
    spark: SparkSession, dump_lines: DataFrame, bucket_rows: int = S.HOT_KEY_ROWS, state_dir: str | None = None
) -> RankProblem:
    """Raw dialect: N = non-blank lines, seeds m/N, all records every round."""
    return parsed_problem(spark, link_lists(spark, C.parsed_raw(dump_lines), state_dir), bucket_rows)


def parsed_problem(spark: SparkSession, parsed: DataFrame, bucket_rows: int = S.HOT_KEY_ROWS) -> RankProblem:
    """The raw dialect from stored (title, links) of every non-blank line."""
    records = parsed.filter(F.col("title").isNotNull())
    seed = raw_seed(parsed)
    nodes = records.select(
        F.explode(F.array_union(F.array("title"), F.col("links"))).alias("node")
    ).distinct()
    weights = prepare_weights(spark, occurrence_weights(records), nodes, bucket_rows)
    return RankProblem(seed=seed, first=weights, later=weights)


def clean_problem(
    spark: SparkSession, dump_lines: DataFrame, bucket_rows: int = S.HOT_KEY_ROWS, state_dir: str | None = None
) -> RankProblem:
    """Clean dialect: N = distinct titles, seeds 1/N per record in round 1,
    then one (greatest) link list per title."""
    parsed = link_lists(spark, C.parsed_clean(dump_lines), state_dir)
    records = parsed.filter(F.col("title").isNotNull() & (F.size("links") > 0))
    seed = clean_seed(parsed.select("title", (F.size("links") > 0).alias("linked")))
    nodes = records.select(
        F.explode(F.array_union(F.array("title"), F.col("links"))).alias("node")
    ).distinct()
    nodes = storage.materialize(spark, nodes, "nodes-clean")
    first = prepare_weights(spark, occurrence_weights(records), nodes, bucket_rows)
    kept = G.dedupe_adjacency(records.select("title", "links"))
    later = prepare_weights(spark, occurrence_weights(kept), nodes, bucket_rows)
    return RankProblem(seed=seed, first=first, later=later)


def link_lists(spark: SparkSession, parsed: DataFrame, state_dir: str | None) -> DataFrame:
    """The parsed records, stored once: in ``state_dir``, where a resumed run
    finds them again, or else in a scratch folder."""
    if state_dir is None:
        return storage.materialize(spark, parsed, "parsed-records")
    path = f"{state_dir}/link-lists"
    if not storage.committed(spark, path):
        storage.write_table(parsed, path)
    return storage.read_table(spark, path)


def claim_state(spark: SparkSession, state_dir: str, dump_lines: DataFrame, dialect: str, damping: float) -> None:
    """Tie a state folder to its run, or raise if it belongs to another one.

    The run is known by its dialect, its damping and a fingerprint of the
    distinct input lines.
    """
    line = F.xxhash64("dump_file", "line_no", "line").cast("decimal(38,0)")
    lines = dump_lines.select("dump_file", "line_no", line.alias("line")).distinct()
    count, total = lines.agg(F.count(F.lit(1)), F.sum("line")).first()
    run = (dialect, float(damping), count, str(total))
    path = f"{state_dir}/run"
    if storage.committed(spark, path):
        kept = tuple(storage.read_table(spark, path).first())
        if kept != run:
            raise ValueError(f"{state_dir} holds the rounds of another run: {kept}, not {run}")
    else:
        storage.write_table(spark.createDataFrame([run], "dialect string, damping double, lines long, hash string"), path)


def run_rounds(
    spark: SparkSession,
    problem: RankProblem,
    state_dir: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    keep_every: int = 1,
) -> DataFrame:
    """Run the loop, writing round i's ranks to ``state_dir/round=i``.

    Rounds that are multiples of ``keep_every`` (and the last one) are
    written as tables and read back, which cuts the lineage; the rounds in
    between stay in one Spark job.  A kept round whose folder holds a
    committed table (its ``_SUCCESS`` marker) is not recomputed, so a stopped
    run started again with the same folder resumes after the last kept round;
    a round cut short has no marker and is redone whole.  Returns the last
    round's ranks.
    """
    start = 0
    for i in range(rounds, 0, -1):
        if storage.committed(spark, f"{state_dir}/round={i}"):
            start = i
            break
    if start == 0 and not storage.committed(spark, f"{state_dir}/round=0"):
        storage.write_table(problem.seed, f"{state_dir}/round=0")
    ranks = storage.read_table(spark, f"{state_dir}/round={start}")
    for i in range(start + 1, rounds + 1):
        weights = problem.first if i == 1 else problem.later
        ranks = propagate(ranks, weights, damping)
        if i % keep_every == 0 or i == rounds:
            path = f"{state_dir}/round={i}"
            storage.write_table(ranks, path)
            ranks = storage.read_table(spark, path)
    problem.first.table.unpersist()
    problem.later.table.unpersist()
    return ranks


def round_trace(spark: SparkSession, state_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """All rounds of a finished run: (round, node, rank); round 0 is the seed.

    The ``round=<i>`` folders are read as one table partitioned by round.
    """
    df = spark.read.option("basePath", state_dir).parquet(f"{state_dir}/round=*")
    return df.select(F.col("round").cast("int").alias("round"), "node", "rank").filter(
        F.col("round") <= rounds
    )


def convergence(trace: DataFrame, rounds: int = ROUNDS, moved_at: float = 1e-6) -> DataFrame:
    """Per round: nodes, rank total, L1 change from the round before and the
    number of nodes that moved more than ``moved_at``.

    A node missing from the previous round (round 0 seeds titles only)
    counts as 0 there.  Keys (round, node) are unique on both sides of the
    join, so it cannot skew.
    """
    prev = trace.filter(F.col("round") < rounds).select(
        (F.col("round") + 1).alias("round"), "node", F.col("rank").alias("prev")
    )
    cur = trace.filter(F.col("round") > 0)
    both = cur.join(prev, ["round", "node"], "full_outer")
    delta = F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("prev", F.lit(0.0)))
    return both.groupBy(F.col("round").cast("int").alias("round")).agg(
        F.count("rank").cast("long").alias("nodes"),
        F.sum("rank").alias("rank_total"),
        F.sum(delta).alias("l1_change"),
        F.count_if(delta > moved_at).cast("long").alias("moved"),
    )


def link_rank(
    spark: SparkSession,
    dump_lines: DataFrame,
    dialect: str = "raw",
    state_dir: str | None = None,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    bucket_rows: int = S.HOT_KEY_ROWS,
    keep_every: int | None = None,
) -> DataFrame:
    """Every node's rank after ``rounds`` rounds: (node, rank).

    ``state_dir`` keeps the rounds; pass the folder of an earlier, stopped run
    to resume it (every round is kept then, unless ``keep_every`` says
    otherwise).  Without it, a fresh folder below the checkpoint root is used
    and every fifth round is kept, which bounds the lineage a lost executor
    has to replay.
    """
    if keep_every is None:
        keep_every = 1 if state_dir else 5
    if state_dir:
        claim_state(spark, state_dir, dump_lines, dialect, damping)
    build = raw_problem if dialect == "raw" else clean_problem
    problem = build(spark, dump_lines, bucket_rows, state_dir)
    state_dir = state_dir or S.scratch_dir(spark, f"rank-{dialect}")
    return run_rounds(spark, problem, state_dir, rounds, damping, keep_every)


def require_titles(dump_lines: DataFrame) -> None:
    """Raise when a non-blank line has no raw title (the strict mode of the
    raw dialect, where such a line would otherwise be counted and dropped)."""
    untitled = C.non_blank(dump_lines).filter(T.raw_title("line").isNull()).limit(1).count()
    if untitled:
        raise ValueError("a non-blank dump line has no <title>; run without strict to count and drop it")


def init_ranks(spark: SparkSession, dump_lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """Seed ranks: m/N per raw title, or 1/N per linked clean title."""
    parse = C.parsed_raw if dialect == "raw" else C.parsed_clean
    parsed = parse(dump_lines).select("title", (F.size("links") > 0).alias("linked"))
    parsed = storage.materialize(spark, parsed, "parsed-titles")
    return raw_seed(parsed) if dialect == "raw" else clean_seed(parsed)


def rank_contributions(
    spark: SparkSession, dump_lines: DataFrame, bucket_rows: int = S.HOT_KEY_ROWS
) -> DataFrame:
    """Round-1 share of every raw link occurrence: m(src) / (N * out_degree).

    A title on very many lines has as many link occurrences; the join of
    occurrences with m is salted on such titles.
    """
    edges = G.link_edges(dump_lines)
    n = C.count_documents(dump_lines).first()["n"]
    m = C.adjacency_raw(dump_lines).groupBy(F.col("title").alias("src")).agg(
        F.count(F.lit(1)).alias("m")
    )
    joined = S.skew_safe_join(edges, m, "src", bucket_rows=bucket_rows)
    return joined.select(
        "dump_file",
        "line_no",
        "pos",
        F.col("dst").alias("node"),
        (F.col("m") / (F.lit(float(n)) * F.col("out_degree"))).alias("share"),
    )
