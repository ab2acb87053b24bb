"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before has kept, and its result is
written before the next one starts, so a run that loses executors repeats
little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.llm.common import stored
from linkdex.llm.language_id import fit_language_model, identify_language
from linkdex.llm.mixing import mix_sources, take_mix
from linkdex.llm.near_duplicates import near_duplicate_groups
from linkdex.llm.segmentation import load_vocabulary, segment_texts
from linkdex.llm.toxicity import fit_toxicity, score_toxicity


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """Rows of ``docs`` whose text meets ``keep`` once ``judge`` has added its
    columns.  These can't replace columns of ``docs`` that have their names."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    return judge(docs.select("text", others)).filter(keep).select("text", "others.*").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language.

    When no document names its language, none can be told and all are dropped.
    """
    model = fit_language_model(docs)
    return _judged(docs, lambda texts: identify_language(texts, model), "accepted")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; without labels, none."""
    machine = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _judged(docs, lambda texts: score_toxicity(texts, machine), "score <= 0.5")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id, one stays.  Documents without an id all stay.
    """
    groups = near_duplicate_groups(docs).filter("doc_id != group_id").select("doc_id")
    repeats = S.broadcast_if_small(stored(groups, "repeats"))
    again = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    again = S.broadcast_if_small(stored(again, "repeated-ids"))
    left = docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
    # Only texts whose id occurs again are moved to find their copies.
    single = left.join(again, "doc_id", "left_anti")
    return single.unionByName(left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring all sources to their target sizes; a document may be taken twice."""
    return take_mix(docs, mix_sources(docs))


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two random segmentations into pieces of every document."""
    return segment_texts(docs, load_vocabulary()).select("doc_id", "lang", "source", "segmentations")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send ``documents`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
