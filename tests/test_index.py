"""TF-IDF index and keyword search on a small corpus with known weights."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.operators import index as I
from tests.conftest import lines_df, page

# Made-up pages for the test.
CORPUS = [
    page("A", "cat cat [[dog]]"),
    page("B", "Cat dog, fish"),
    page("C", "dog &lt;b&gt;"),
    page("A", "cat fish"),
    "<title>E</title>",
]


@pytest.fixture(scope="module")
def index(spark):
    return I.build_index(lines_df(spark, CORPUS)).cache()


def weights(index):
    return {(r.term, r.title): r.tfidf for r in index.collect()}


def test_weights(index):
    w = weights(index)
    assert w[("cat", "A")] == pytest.approx(1.149424, abs=1e-6)
    assert w[("Cat", "B")] == pytest.approx(0.778151, abs=1e-6)
    assert w[(",", "B")] == pytest.approx(0.778151, abs=1e-6)
    assert w[(";", "C")] == pytest.approx(1.012398, abs=1e-6)
    assert w[("b", "C")] == pytest.approx(0.778151, abs=1e-6)
    for t in "ABC":
        assert w[("dog", t)] == pytest.approx(0.301030, abs=1e-6)
    # Integer division: floor(5 / 2) = 2.
    assert w[("fish", "A")] == pytest.approx(0.477121, abs=1e-6)
    assert not any(title == "E" for _, title in w)


def test_counts(spark):
    tf = I.term_frequency(lines_df(spark, CORPUS))
    row = tf.filter((F.col("term") == "cat") & (F.col("title") == "A")).first()
    assert row.tf == 3
    idf = {r.term: r.df for r in I.inverse_doc_frequency(lines_df(spark, CORPUS)).collect()}
    assert idf["dog"] == 3 and idf["fish"] == 2


def test_posting_lists_filtered(spark):
    tf = I.term_frequency(lines_df(spark, CORPUS))
    rows = I.posting_lists(tf, ["dog"]).collect()
    assert len(rows) == 1 and [p.title for p in rows[0].postings] == ["A", "B", "C"]


def test_posting_lists_of_all_terms(spark):
    tf = I.term_frequency(lines_df(spark, CORPUS)).cache()
    expected = {}
    for r in sorted(tf.collect(), key=lambda r: r.title):
        expected.setdefault(r.term, []).append((r.title, r.wf))
    rows = I.posting_lists(tf).collect()
    assert len(rows) == len(expected)
    assert {r.term: [tuple(p) for p in r.postings] for r in rows} == expected


def test_posting_chunks_hold_every_posting_once(spark):
    tf = I.term_frequency(lines_df(spark, [page(f"T{i:02}", "dog" if i else "dog cat") for i in range(40)]))
    rows = I.posting_chunks(tf, chunk_rows=10).collect()
    dog = [r for r in rows if r.term == "dog"]
    assert len(dog) > 1 and max(len(r.postings) for r in dog) < 40
    assert all([p.title for p in r.postings] == sorted(p.title for p in r.postings) for r in rows)
    got = sorted((r.term, p.title, p.wf) for r in rows for p in r.postings)
    assert got == sorted((r.term, r.title, r.wf) for r in tf.collect())


@pytest.mark.parametrize("invert", [I.posting_lists, I.posting_chunks])
def test_lists_begin_where_postings_arrive(spark, invert):
    tf = spark.createDataFrame([("dog", "A", 1.0), ("dog", "B", 1.0), ("cat", "A", 1.0)], "term string, title string, wf double")
    rows = invert(tf)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "collect_list" not in plan[plan.index("Exchange") :]
    assert sorted((r.term, len(r.postings)) for r in rows.collect()) == [("cat", 1), ("dog", 2)]


def test_salted_idf_join_is_exact(spark):
    plain = weights(I.build_index(lines_df(spark, CORPUS)))
    salted = weights(I.build_index(lines_df(spark, CORPUS), bucket_rows=1))
    assert salted == pytest.approx(plain, rel=1e-15)


def test_large_idf_tables_are_joined_by_term(spark, index, monkeypatch):
    monkeypatch.setattr(S, "BROADCAST_MAX_ROWS", 0)
    salted = weights(I.build_index(lines_df(spark, CORPUS), bucket_rows=1))
    assert salted == pytest.approx(weights(index), rel=1e-15)


def test_only_rare_terms_are_joined_by_term(spark, index, monkeypatch):
    moved, salt = [], S.salt_big_side

    def counted(df, key, *rest, **named):
        moved.extend(r.term for r in df.collect() if key == "term")
        return salt(df, key, *rest, **named)

    monkeypatch.setattr(S, "salt_big_side", counted)
    monkeypatch.setattr(S, "BROADCAST_MAX_ROWS", 3)
    got = weights(I.build_index(lines_df(spark, CORPUS)))
    assert got == pytest.approx(weights(index), rel=1e-15)
    assert moved and not {"dog", "fish"} & set(moved)


def test_terms_are_counted_where_texts_arrive(spark):
    # Made-up pages: one title has most of the lines, and all are delivered twice.
    lines = lines_df(spark, [page("Hot" if i % 4 else f"T{i}", f"dog dog cat{i % 3}") for i in range(40)])
    lines = lines.unionByName(lines)
    plain = I.term_frequency(lines)
    spread = I.term_frequency(lines, bucket_lines=5)
    assert {(r.term, r.title): r.tf for r in plain.collect()}["dog", "Hot"] == 60
    assert sorted(plain.collect()) == sorted(spread.collect())
    plan = plain._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_task_counts_few_megabytes_of_text(spark):
    # Made-up pages, each one long word.
    cores = spark.sparkContext.defaultParallelism
    word = F.rpad(F.col("id").cast("string"), 4_000_000, "x")
    line = F.concat(F.lit("<title>"), "id", F.lit("</title><text>"), word, F.lit("</text>"))
    lines = spark.range(cores + 1).select(F.lit("f").alias("dump_file"), F.col("id").alias("line_no"), line.alias("line"))
    plan = I.term_frequency(lines)._jdf.queryExecution().executedPlan().toString()
    tasks = int(re.search(r"hashpartitioning\(title#\d+, (\d+)\)", plan)[1])
    assert tasks > cores


def test_titles_are_listed_without_their_texts(spark):
    titles = I.indexed_lines(lines_df(spark, CORPUS)).select("title").distinct()
    assert "first(body" not in titles._jdf.queryExecution().executedPlan().toString()


def test_titles_per_term_need_no_counts(spark):
    # Made-up pages: one title has most of the lines, and all are delivered twice.
    lines = lines_df(spark, [page("Hot" if i % 4 else f"T{i}", f"dog dog cat{i % 3} [[x]]") for i in range(40)] + CORPUS)
    lines = lines.unionByName(lines)
    counted = sorted(I.document_frequency(I.term_frequency(lines)).collect())
    assert counted == sorted(I.titles_per_term(lines).collect())
    assert counted == sorted(I.titles_per_term(lines, bucket_lines=5).collect())


def test_summary_stores_no_postings(spark, monkeypatch):
    stored, write = [], I.storage.materialize
    monkeypatch.setattr(I.storage, "materialize", lambda s, df, name: stored.append(df.columns) or write(s, df, name))
    assert tuple(I.index_summary(lines_df(spark, CORPUS)).first()) == (5, 4, 3, 13, 7, 10)
    assert not any("term" in columns for columns in stored)
