"""Every stage of the corpus pipeline on odd rows and on empty tables."""

import os

import pytest

import corpus_pipeline as CP
from linkdex import session as S
from tests.llm.conftest import docs_df, prose


@pytest.fixture(scope="module")
def no_labels(spark):
    folder = S.scratch_dir(spark, "labels")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark):
    """Made-up texts: the word 'grubby' marks the toxic ones."""
    docs = docs_df(spark, [(i, prose(i, 30) + (" grubby" if i % 4 == 0 else ""), "en", "s") for i in range(200)])
    folder = S.scratch_dir(spark, "labels")
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert ids(CP.drop_toxic(spark, docs, folder)) == [i for i in range(200) if i % 4]


def test_one_row_of_a_repeated_document_stays(spark):
    rows = [(1, prose(1, 30), "en", "s")] * 3 + [(2, prose(2, 30), "en", "s"), (None, prose(3, 30), "en", "s")]
    kept = CP.drop_near_duplicates(spark, docs_df(spark, rows), "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2]


def test_mix_takes_whole_rows(spark, odd_docs):
    taken = CP.mix(spark, odd_docs, "")
    assert taken.columns == odd_docs.columns
    assert taken.distinct().exceptAll(odd_docs.distinct()).count() == 0
    assert CP.mix(spark, odd_docs.limit(0), "").count() == 0


def test_last_stage_segments_every_row(spark, odd_docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    found = CP.segment(spark, odd_docs, "")
    assert ids(found) == ids(odd_docs)
    assert CP.segment(spark, odd_docs.limit(0), "").count() == 0
