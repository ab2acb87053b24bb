"""End-to-end jobs over a stored dump, as a data team schedules them.

Each job reads the dump-lines table at ``input_path`` and writes its result
to ``output_path``; none keeps data on the driver.

* ``link_rank_raw_job``   -- raw-dialect ranks, top k, as 'title score' lines.
* ``link_rank_clean_job`` -- clean-dialect ranks of all nodes, 'title<TAB>score'.
* ``build_index_job``     -- the TF-IDF index as a Parquet table.
* ``search_job``          -- one query against a stored index, 'title<TAB>score'.

The rank jobs keep each round in ``state_dir``; running a job again with the
same ``state_dir`` after a stop resumes after the last completed round, and
writes its output even if no round was left.  A folder that holds the rounds of
another input or other parameters is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import index as I
from linkdex.operators import rank as RK
from linkdex.operators import ranking as R
from linkdex.operators import search as Q
from linkdex.sources import dump, storage


def as_ranking(ranks: DataFrame) -> DataFrame:
    return ranks.select(F.col("node").alias("title"), F.col("rank").alias("score"))


def link_rank_raw_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rounds: int = RK.ROUNDS,
    damping: float = RK.DAMPING,
    k: int = RK.TOP_K,
    state_dir: str | None = None,
    input_format: str = "parquet",
    strict: bool = False,
) -> None:
    """Raw-dialect ranking: the k best nodes as 'title score' lines.

    ``input_format`` is ``parquet`` (a dump-lines table) or ``text`` (dump
    files, one page per line).  With ``strict`` a non-blank line without a
    title fails the job instead of being counted in N and dropped.
    """
    lines = dump.read_lines(spark, input_path, input_format)
    if strict:
        RK.require_titles(lines)
    ranks = RK.link_rank(spark, lines, "raw", state_dir=state_dir, rounds=rounds, damping=damping)
    storage.write_ranking(R.top_k(as_ranking(ranks), k), output_path, sep=" ", one_file=True)


def link_rank_clean_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rounds: int = RK.ROUNDS,
    damping: float = RK.DAMPING,
    state_dir: str | None = None,
    input_format: str = "parquet",
    one_file: bool = False,
) -> None:
    """Clean-dialect ranking: every node as 'title<TAB>score' lines, in ordered
    part files or ``one_file``."""
    lines = dump.read_lines(spark, input_path, input_format)
    ranks = RK.link_rank(spark, lines, "clean", state_dir=state_dir, rounds=rounds, damping=damping)
    storage.write_ranking(as_ranking(ranks), output_path, sep="\t", one_file=one_file)


def build_index_job(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet"
) -> None:
    """Build the TF-IDF index of the dump and store it, one posting per row."""
    lines = dump.read_lines(spark, input_path, input_format)
    storage.write_index(I.build_index(lines), output_path)


def search_job(spark: SparkSession, index_path: str, output_path: str, query: str, one_file: bool = False) -> None:
    """Score one query (words joined by single spaces) against a stored index;
    the ranking goes to ordered part files or ``one_file``."""
    index = storage.read_index(spark, index_path)
    storage.write_ranking(Q.search(spark, index, query), output_path, sep="\t", one_file=one_file)


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh output folder below the checkpoint root."""
    return S.scratch_dir(spark, name)
