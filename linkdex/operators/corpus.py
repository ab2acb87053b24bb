"""Corpus operators: from delivered dump lines to parsed page records.

A dump may deliver the same (dump_file, line_no) more than once; the copies
are equal rows.  Every operator works on the *corpus*, one row per distinct
(dump_file, line_no).  Deduplication is one shuffle keyed by the line key, and
each operator projects first -- blank test, title and link extraction happen
map-side -- so the shuffle carries only the columns the operator needs,
never more than the raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.functions import text as T

LINE_KEY = ["dump_file", "line_no"]


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (dump_file, line_no); copies of a line are equal rows."""
    return df.dropDuplicates(LINE_KEY)


def non_blank(dump_lines: DataFrame) -> DataFrame:
    """Rows whose line holds a code point above U+0020 (copies still present)."""
    return dump_lines.filter(~T.is_blank("line"))


def non_blank_lines(dump_lines: DataFrame) -> DataFrame:
    """Corpus lines that are not blank: (dump_file, line_no, line)."""
    return distinct_lines(non_blank(dump_lines).select(*LINE_KEY, "line"))


def count_documents(dump_lines: DataFrame) -> DataFrame:
    """N of the raw dialect and of the index: non-blank corpus lines.

    Only the line key is shuffled; the line text is read and tested map-side.
    """
    keys = non_blank(dump_lines).select(*LINE_KEY).distinct()
    return keys.agg(F.count(F.lit(1)).cast("long").alias("n"))


def extract_titles(dump_lines: DataFrame, dialect: str = "raw") -> DataFrame:
    """(dump_file, line_no, title) per non-blank line; title null if absent.

    ``raw`` allows attributes on the title tag; ``clean`` needs a literal
    ``<title>`` and leaves the value untrimmed (the clean rank trims it).
    """
    rule = T.raw_title if dialect == "raw" else T.literal_title
    return distinct_lines(non_blank(dump_lines).select(*LINE_KEY, rule("line").alias("title")))


def extract_links(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, links) per non-blank line, raw links in order."""
    return distinct_lines(non_blank(dump_lines).select(*LINE_KEY, T.raw_links("line").alias("links")))


def clean_links(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, links) per non-blank line, clean-dialect links."""
    links = T.clean_links(T.raw_links("line"))
    return distinct_lines(non_blank(dump_lines).select(*LINE_KEY, links.alias("links")))


def parsed_raw(dump_lines: DataFrame) -> DataFrame:
    """Every non-blank corpus line with its raw title (nullable) and raw links.

    Carries untitled lines too, so one pass yields both N and the records.
    """
    return distinct_lines(
        non_blank(dump_lines).select(
            *LINE_KEY, T.raw_title("line").alias("title"), T.raw_links("line").alias("links")
        )
    )


def parsed_clean(dump_lines: DataFrame) -> DataFrame:
    """Every non-blank corpus line with its clean title (nullable) and clean links."""
    return distinct_lines(
        non_blank(dump_lines).select(
            *LINE_KEY,
            T.clean_title("line").alias("title"),
            T.clean_links(T.raw_links("line")).alias("links"),
        )
    )


def adjacency_raw(dump_lines: DataFrame) -> DataFrame:
    """Raw adjacency: one link list per titled record, linkless ones included."""
    return parsed_raw(dump_lines).filter(F.col("title").isNotNull())


def adjacency_clean(dump_lines: DataFrame) -> DataFrame:
    """Clean adjacency: one cleaned link list per titled record with links."""
    return parsed_clean(dump_lines).filter(F.col("title").isNotNull() & (F.size("links") > 0))


def count_titles(dump_lines: DataFrame) -> DataFrame:
    """N of the clean dialect: distinct clean titles of non-blank lines.

    Duplicate lines cannot change a distinct count of titles, so no line-key
    shuffle is needed; partial aggregation collapses each title map-side.
    """
    titles = non_blank(dump_lines).select(T.clean_title("line").alias("title"))
    return titles.agg(F.count_distinct("title").cast("long").alias("n"))


def delivered_bodies(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, title, body) of non-blank rows with a literal title
    (copies still present)."""
    rows = non_blank(dump_lines).select(
        *LINE_KEY, T.literal_title("line").alias("title"), T.body("line").alias("body")
    )
    return rows.filter(F.col("title").isNotNull())


def extract_body(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, title, body) for non-blank lines with a literal title."""
    return distinct_lines(delivered_bodies(dump_lines))


def strip_markup(dump_lines: DataFrame) -> DataFrame:
    """Bodies ready for tokenizing: link brackets and entities made spaces."""
    pages = distinct_lines(delivered_bodies(dump_lines).filter(F.col("body").isNotNull()))
    return pages.withColumn("body", T.strip_markup("body"))


def duplicate_titles(dump_lines: DataFrame) -> DataFrame:
    """Raw titles on two or more corpus lines, with their distinct line texts.

    Texts are compared by their SHA-256 digest, so the shuffles carry 32 bytes
    per line instead of whole pages.  The distinct count is planned as an
    aggregation on (title, digest) first, which spreads a title that owns a
    large share of all lines over many tasks.
    """
    lines = distinct_lines(
        non_blank(dump_lines).select(
            *LINE_KEY,
            T.raw_title("line").alias("title"),
            F.unhex(F.sha2("line", 256)).alias("digest"),
        )
    ).filter(F.col("title").isNotNull())
    per_title = lines.groupBy("title").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("digest").alias("texts"),
    )
    return per_title.filter(F.col("lines") >= 2).select(
        "title", F.col("lines").cast("long"), F.col("texts").cast("long")
    )
