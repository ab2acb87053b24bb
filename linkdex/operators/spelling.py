"""Spelling suggestions: the indexed term closest to a word the index lacks.

Words and terms within two edits of each other share a key, so they are found
by an equality join and only words that meet on a key are compared.  Keys of a
short term are the term with up to two characters deleted.  A long term has
too many of these; it is cut in three, and two edits leave one piece whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.sources import storage

EDITS = 2

# A word of up to this many characters is allowed one edit, a longer one two.
ONE_EDIT_LENGTH = 5

# Terms of up to this many characters (some 100 keys) are found by deletions.
SHORT = 14


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1))


def _deletions(text: Column) -> Column:
    """``text`` with none, one and two characters deleted."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    one = F.transform(places, lambda i: _without(text, i))
    # The second deletion comes before the first, so no pair is made twice.
    two = F.flatten(
        F.transform(
            F.filter(places, lambda i: i > 1),
            lambda i: F.transform(F.sequence(F.lit(1), i - 1), lambda j: _without(_without(text, i), j)),
        )
    )
    return F.array_distinct(F.concat(F.array(text), one, two))


def _piece(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """Piece ``number`` (0 to 2) of a term of ``length`` characters, cut from
    ``text`` with its start moved by ``shift``, with length and number."""
    size = F.floor(length / (EDITS + 1)).cast("int")
    start = number * size + shift + 1
    size = F.when(number == EDITS, length - size * EDITS).otherwise(size)
    inside = (start >= 1) & (start + size - 1 <= F.length(text))
    return F.when(inside, F.concat_ws(":", length, number, F.substr(text, start, size)))


def _numbers(low: int, high: int) -> Column:
    return F.array(*(F.lit(i) for i in range(low, high + 1)))


def term_keys(text: Column) -> Column:
    pieces = F.transform(_numbers(0, EDITS), lambda i: _piece(text, F.length(text), i, F.lit(0)))
    return F.when(F.length(text) <= SHORT, _deletions(text)).otherwise(pieces)


def word_keys(text: Column) -> Column:
    """Every key that a term within two edits of ``text`` can have."""
    lengths = F.filter(F.transform(_numbers(-EDITS, EDITS), lambda d: F.length(text) + d), lambda n: n > SHORT)
    pieces = F.flatten(
        F.transform(
            lengths,
            lambda n: F.flatten(
                F.transform(
                    _numbers(0, EDITS), lambda i: F.transform(_numbers(-EDITS, EDITS), lambda s: _piece(text, n, i, s))
                )
            ),
        )
    )
    short = F.when(F.length(text) <= SHORT + EDITS, _deletions(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(short, F.array_compact(pieces)))


def spelling_suggestions(word_hits: DataFrame, terms: DataFrame) -> DataFrame:
    """(word, uses, suggestion, edits, df) of every word that no title holds.

    ``word_hits`` has word, uses and df, ``terms`` has term and df.  The
    suggestion is the term with a letter or digit that takes the fewest edits
    from the word, regardless of case: at most one for a word of up to five
    characters, two for a longer one.  Ties go to the term under the most
    titles, then to the first in code-point order.
    """
    spark = terms.sparkSession
    unknown = storage.materialize(spark, word_hits.filter("df = 0").select("word", "uses"), "unknown-words")
    lower = unknown.select("word", F.lower("word").alias("typed"))
    wanted = lower.select("word", "typed", F.explode(word_keys(F.col("typed"))).alias("key"))
    wanted = storage.materialize(spark, wanted, "word-keys")
    usable = terms.filter(F.col("term").rlike(r"[\p{L}\p{Nd}]")).select("term", "df", F.lower("term").alias("known"))
    offered = usable.select("term", "df", "known", F.explode(term_keys(F.col("known"))).alias("key"))
    # Few words are misspelt, so most keys of terms meet none and end here.
    offered = offered.join(S.broadcast_if_small(wanted.select("key").distinct()), "key", "left_semi")
    allowed = F.when(F.length("typed") <= ONE_EDIT_LENGTH, 1).otherwise(EDITS)
    met = S.skew_safe_join(storage.materialize(spark, offered, "term-keys"), wanted, "key")
    met = met.filter(F.abs(F.length("typed") - F.length("known")) <= allowed)
    close = met.withColumn("edits", F.levenshtein("typed", "known", EDITS)).filter(
        (F.col("edits") >= 0) & (F.col("edits") <= allowed)
    )
    best = close.groupBy("word").agg(F.min(F.struct("edits", (-F.col("df")).alias("rarity"), "term")).alias("best"))
    return unknown.join(best, "word", "left").select(
        "word", "uses", F.col("best.term").alias("suggestion"), "best.edits", (-F.col("best.rarity")).alias("df")
    )
