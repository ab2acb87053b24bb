"""Near-duplicate texts by weighted min-hashing of word shingles.

A text is the set of its runs of five words.  Candidates are found by
probability Jaccard similarity: the chance that a random draw, made alike for
all texts, picks the same shingle from both, where a repeated shingle weighs
more by the logarithm of its count.  ProbMinHash makes such draws: shingles
arrive in random order, heavy ones sooner, and each of many slots keeps its
first arrival.  Texts that agree in all slots of a band are then compared
exactly, by the plain Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex import session as S
from linkdex.llm.arrays import mixed, runs, span_hashes, text_bytes, uniform, word_spans
from linkdex.llm.common import stored
from linkdex.llm.links import connected

WORDS = 5

# A pair at similarity 0.8 agrees in none of the 32 bands of 7 slots once in
# 1,900 pairs; one at 0.4 agrees in some band once in 20.
BANDS, ROWS = 32, 7

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: these scripts have
# no blanks, so each character is a word.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def plain_words(text: str) -> Column:
    """A text's words in lower case with blanks between them: runs of letters,
    marks and digits, or single characters of scripts without blanks."""
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.col(text))
    return F.lower(F.regexp_replace(spaced, r"[^a-zA-Z0-9\p{L}\p{M}\p{N}]+", " "))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, in text order, and the number of
    words and a hash of all words of each text.  Texts must hold ``plain_words``."""
    data, ends = text_bytes(texts)
    starts, stops = word_spans(data, ends)
    words = span_hashes(data, starts, stops)
    counts = np.diff(np.searchsorted(starts, ends))
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    sums = np.concatenate(([0], np.cumsum(mixed(words + mixed(place))))).astype(np.uint64)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    whole = sums[bounds[1:]] - sums[bounds[:-1]]
    n = len(words) - WORDS + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), counts, whole
    joined = np.zeros(n, np.uint64)
    for i in range(WORDS):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    inside = text[:n] == text[WORDS - 1 :]
    return text[:n][inside], mixed(joined[inside]), counts, whole


def prob_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """For every text, the element that arrives first in each slot.

    Every element arrives again and again, at exponential intervals with its
    weight as rate, each time in a random slot.  An element is done once it
    arrives later than the latest first arrival of its text: nothing it does
    from then on can matter.
    """
    first = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, np.uint64)
    clock, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        draw = mixed(element + np.uint64(turn * 0xD1342543DE82EF95 % (1 << 64)))
        clock = clock - np.log(uniform(draw)) / weight
        slot = text * slots + (mixed(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, clock)
        won = clock == first[slot]
        winner[slot[won]] = element[won]
        if turn < 4 or turn % 4 == 0:
            latest = first.reshape(texts, slots).max(axis=1)
            going = clock < latest[text]
            text, element, weight, clock = text[going], element[going], weight[going], clock[going]
    return winner.reshape(texts, slots)


def counted(text: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, element) pairs with their number."""
    order = np.lexsort((element, text))
    text, element = text[order], element[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (element[1:] != element[:-1])
    at = np.flatnonzero(new)
    return text[at], element[at], np.diff(np.append(at, len(text)))


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, content hash (null without words) and band hashes of every text."""
    factors = mixed(np.arange(1, ROWS + 1)) | np.uint64(1)
    for batch in batches:
        for at, to in runs(batch.column(1)):
            text, element, words, whole = shingles(batch.column(1).slice(at, to - at))
            text, element, weight = counted(text, element)
            distinct = np.bincount(text, minlength=to - at)
            several = np.flatnonzero(distinct)
            number = np.cumsum(distinct > 0) - 1
            first = np.repeat(element[np.searchsorted(text, several)][:, None], BANDS * ROWS, axis=1)
            # A text of one shingle has it in every slot; the others draw.
            draws = np.flatnonzero(distinct > 1)
            use = distinct[text] > 1
            place = np.cumsum(distinct > 1) - 1
            first[number[draws]] = prob_min_hash(
                place[text[use]], element[use], 1 + np.log(weight[use]), len(draws), BANDS * ROWS
            )
            bands = (first.reshape(len(several), BANDS, ROWS) * factors).sum(axis=2, dtype=np.uint64)
            bands = mixed(bands + mixed(np.arange(BANDS)))
            sizes = np.zeros(to - at + 1, np.int32)
            sizes[1:][several] = BANDS
            yield pa.record_batch(
                [
                    batch.column(0).slice(at, to - at),
                    pa.array(whole.view(np.int64), mask=words == 0),
                    pa.array(words, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))),
                ],
                names=["id", "content", "words", "bands"],
            )


def _shingle_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and the distinct shingle hashes of every text."""
    for batch in batches:
        for at, to in runs(batch.column(1)):
            text, element, _, _ = shingles(batch.column(1).slice(at, to - at))
            text, values, _ = counted(text, element)
            ends = np.searchsorted(text, np.arange(to - at + 1))
            yield pa.record_batch(
                [
                    batch.column(0).slice(at, to - at),
                    pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                ],
                names=["id", "shingles"],
            )


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common values among all values of two arrays without repeats."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2), batch.column(3))
        found = [
            jaccard(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
            for a, b in pairs
        ]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["id", "other", "similarity"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every shingle of a text, with the number of its shingles."""
    for batch in batches:
        values = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column(2)]
        counts = np.array([len(v) for v in values], np.int64)
        row = np.repeat(np.arange(len(values)), counts)
        if len(row):
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(counts[row]), pa.array(np.concatenate(values))],
                names=["id", "component", "n", "shingle"],
            )


def overlapping(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different components that can reach ``threshold``.

    ``texts`` has id, component and shingles.  With the shingles of all texts
    in one order, rare ones first, two similar texts must share one early on:
    a text has only so many others to spare.  A passage found in many texts
    comes late in each, so it makes no pairs.
    """
    kind = texts.schema["id"].dataType.simpleString()
    listed = texts.select("id", "component", "shingles").mapInArrow(
        _listed, f"id {kind}, component {kind}, n bigint, shingle bigint"
    )
    listed = stored(listed, "unjoined-shingles")
    common = listed.groupBy("shingle").agg(F.count("id").alias("texts")).filter("texts > 1")
    own = Window.partitionBy("id")
    # Shingles of one text alone come first; only their number matters.
    place = F.col("n") - F.count("shingle").over(own) + F.row_number().over(own.orderBy("texts", "shingle"))
    early = listed.join(common, "shingle").withColumn("place", place)
    early = stored(early.filter(F.col("n") - F.col("place") + 1 >= threshold * F.col("n") - 1e-9), "early-shingles")
    x, y = early.alias("x"), early.alias("y")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    enough = threshold / (1 + threshold) * (F.col("x.n") + F.col("y.n")) - 1e-9
    both = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
    return x.join(y, both & (F.col("x.component") != F.col("y.component")) & (left >= enough)).select(
        F.col("x.id").alias("id"), F.col("y.id").alias("other")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """(``key``, ``group_id``) of every document: the smallest key that links
    of at least ``threshold`` similarity lead to.

    Words are runs of letters and digits, regardless of case; in scripts
    without blanks every character is one.  Texts of the same words are one
    text from the start, however many copies there are.
    Texts of fewer than five words match their copies only.  Null texts and
    texts without words are in groups of their own.  Rows that repeat a key
    count as one document; if their texts differ, the first in code-point
    order is compared.

    Texts that share a band are first compared with the smallest key they
    share a band with, which joins nearly all groups.  Where a band still
    holds several groups, pairs between them that share enough rare shingles
    are compared too, so no link is lost to the short cut.
    """
    kind = docs.schema[key].dataType.simpleString()
    lower = docs.select(F.col(key).alias("id"), plain_words(text).alias("text"))
    read = stored(
        lower.mapInArrow(_banded, f"id {kind}, content bigint, words bigint, bands array<bigint>"), "text-bands"
    )
    worded = read.filter("content is not null")
    copies = stored(worded.groupBy("content", "words").agg(F.min("id").alias("text_id")), "distinct-texts")
    banded = read.join(copies.select(F.col("text_id").alias("id")), "id", "left_semi").select(
        "id", F.explode("bands").alias("band")
    )
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader != last")
    shared = stored(banded.join(leaders.drop("last"), "band").distinct(), "shared-bands")

    involved = S.broadcast_if_small(shared.select("id").distinct())
    kept = stored(
        lower.join(involved, "id", "left_semi").groupBy("id").agg(F.min("text")).mapInArrow(_shingle_bytes, f"id {kind}, shingles binary"),
        "shingles",
    )

    def compared(pairs: DataFrame) -> DataFrame:
        """``pairs`` (id, other) with their exact similarity."""
        mine = pairs.join(kept, "id").withColumnRenamed("shingles", "a")
        theirs = kept.select(F.col("id").alias("other"), F.col("shingles").alias("b"))
        both = mine.join(theirs, "other").select("id", "other", "a", "b")
        return stored(both.mapInArrow(_similarities, f"id {kind}, other {kind}, similarity double"), "similarities")

    def linked(pairs: DataFrame) -> DataFrame:
        return compared(pairs.distinct()).filter(F.col("similarity") >= threshold).select("id", "other")

    links = linked(shared.groupBy("id").agg(F.min("leader").alias("other")).filter("id != other"))
    placed = shared.select("id", "band").join(connected(links), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    unjoined = stored(placed.join(split, "band", "left_semi").select("id", "component").distinct(), "unjoined")
    links = links.union(linked(overlapping(kept.join(unjoined, "id"), threshold)))
    groups = connected(links)
    of_text = copies.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "content", "words", F.coalesce("component", "text_id").alias("group_id")
    )
    grouped = read.select("id", "content", "words").join(of_text, ["content", "words"], "left")
    return grouped.groupBy(F.col("id").alias(key)).agg(F.min(F.coalesce("group_id", "id")).alias("group_id"))
