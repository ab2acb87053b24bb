"""Each text-preparation job over a folder of tables, as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkdex.llm.common import fold


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is never learned from."""
    from linkdex.llm.language_id import fit_language_model, identify_language

    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold("doc_id", 5) == 0)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them are never learned from."""
    from linkdex.llm.toxicity import fit_toxicity, score_toxicity

    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").filter(fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; labels of a third of them are never learned from."""
    from linkdex.llm.quality import fit_quality, score_quality

    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").filter(fold("doc_id", 3) != 1)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    from linkdex.llm.mixing import mix_sources

    return mix_sources(_read(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    from linkdex.llm.near_duplicates import near_duplicate_groups

    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all vectors."""
    from linkdex.llm.vector_search import nearest_vectors

    return nearest_vectors(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal vectors of one label."""
    from linkdex.llm.vector_links import link_vectors

    return link_vectors(_read(spark, tables_dir, "embeddings"))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two random segmentations of every document, and whether the first decodes to its text."""
    from linkdex.llm.segmentation import decode_pieces, load_vocabulary, segment_texts

    vocabulary = load_vocabulary()
    found = segment_texts(_read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = decode_pieces(F.try_element_at("segmentations", F.lit(1))["ids"], vocabulary)
    return found.withColumn("exact", decoded.eqNullSafe(F.col("text"))).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    from linkdex.llm.main_text import extract_main_text

    found = extract_main_text(_read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, with a digest of the groups."""
    from linkdex.llm.token_alignment import align_tokens, link_scores, load_vocabularies

    vocabularies = load_vocabularies()
    aligned = align_tokens(_read(spark, tables_dir, "documents"), vocabularies)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"), vocabularies)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
