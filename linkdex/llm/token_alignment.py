"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens of bytes.  Where tokens of both end at
the same byte, a group ends: the least piece of text that both write in whole
tokens.  Inside a group, tokens that share bytes are linked.  Counted over all
texts, links show which tokens stand for each other.

A word with its leading blank begins a token in nearly every tokenizer, so
texts are cut into windows at blanks that begin a token of both.  The same
windows come again and again; each is aligned once and then looked up by its
token ids.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from linkdex.llm.arrays import runs
from linkdex.llm.common import stored

# How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Aligned windows are forgotten when they hold this many tokens.
KEPT_TOKENS = 500_000

# Id pairs whose counts are sent to every task, the most frequent ones: 17
# bytes each.  Texts with rarer pairs get those counts by a join.
SENT_PAIRS = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others for 256 and up in their order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabularies:
    """Two vocabularies: A byte-level, B of pieces.  Only files' contents are
    kept, so tasks need no access to the files."""

    merges: dict[bytes, int]
    model: bytes

    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def load_vocabularies(byte_level: str | None = None, pieces: str | None = None) -> Vocabularies:
    """Read a byte-level BPE vocabulary (``tokenizers`` JSON) and a SentencePiece
    model, by default those in the folder that ``TOKENIZER_DIR`` names.

    Special tokens are left out: their strings inside texts are plain text.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = json.load(f)
    symbols, special = byte_symbols(), {t["id"] for t in content["added_tokens"]}
    vocabulary = {t: i for t, i in content["model"]["vocab"].items() if i not in special}
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return Vocabularies({bytes(symbols[c] for c in t): i for t, i in vocabulary.items()}, model)


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [
        bytes([int(model.id_to_piece(i)[3:-1], 16)])
        if model.is_byte(i)
        else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


@dataclass
class Side:
    """What is known of the tokens of one tokenizer, by id."""

    tokens: list[bytes]
    lengths: np.ndarray = field(init=False)
    spaced: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.spaced = np.array([t[:1] == b" " for t in self.tokens])


class Windows:
    """Alignments of windows, by number."""

    def __init__(self, a: Side, b: Side) -> None:
        self.lengths_a, self.lengths_b, self.size = a.lengths.tolist(), b.lengths.tolist(), len(b.tokens)
        self.kind = link_type(len(a.tokens), len(b.tokens)).char
        self.names = list(map(str, range(max(len(a.tokens), len(b.tokens)))))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.tokens = 0

    def align(self, a: tuple[int, ...], b: tuple[int, ...]) -> int:
        """Align the window of the tokens ``a`` and ``b``; returns its number."""
        lengths_a, lengths_b, names, size = self.lengths_a, self.lengths_b, self.names, self.size
        links, group, i, j, from_b = [], names[a[0]], 0, 0, 0
        end_a, end_b = lengths_a[a[0]], lengths_b[b[0]]
        while True:
            links.append(a[i] * size + b[j])
            if end_a < end_b:
                i += 1
                end_a += lengths_a[a[i]]
                group += "," + names[a[i]]
                continue
            j += 1
            if end_a == end_b:
                group += "|" + ",".join([names[x] for x in b[from_b:j]])
                i += 1
                if i == len(a):
                    break
                from_b = j
                end_a += lengths_a[a[i]]
                group += ";" + names[a[i]]
            end_b += lengths_b[b[j]]
        number = self.numbers[a, b] = len(self.groups)
        self.groups.append(group)
        self.links.append(array(self.kind, links).tobytes())
        self.tokens += len(a) + len(b)
        return number


def _cuts(a: np.ndarray, b: np.ndarray, sides: tuple[Side, Side]) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers in ``a`` and in ``b`` at which windows begin.  Both hold the
    tokens of the same bytes."""
    starts = [np.cumsum(s.lengths[t]) - s.lengths[t] for s, t in zip(sides, (a, b))]
    spaced = [np.flatnonzero(s.spaced[t]) for s, t in zip(sides, (a, b))]
    shared, at_a, at_b = np.intersect1d(starts[0][spaced[0]], starts[1][spaced[1]], assume_unique=True, return_indices=True)
    return spaced[0][at_a], spaced[1][at_b]


def _aligned(batches: Iterator[pa.RecordBatch], vocabularies: Vocabularies) -> Iterator[pa.RecordBatch]:
    encode = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=vocabularies.merges, special_tokens={}).encode_ordinary
    pieces = vocabularies.pieces()
    tokens_a = [b""] * (max(vocabularies.merges.values()) + 1)
    for token, i in vocabularies.merges.items():
        tokens_a[i] = token
    sides = Side(tokens_a), Side(piece_bytes(pieces))
    known, tokens_b = Windows(*sides), sides[1].tokens
    wide = link_type(len(tokens_a), len(tokens_b)).itemsize
    for batch in batches:
        for at, to in runs(batch.column(1), 1 << 20):
            texts = batch.column(1).slice(at, to - at).to_pylist()
            ids = []
            for text, b in zip(texts, pieces.encode([t or "" for t in texts], num_threads=1)):
                # Byte-level tokens always give their text back; pieces may not.
                same = text and b"".join(map(tokens_b.__getitem__, b)) == f" {text}".encode()
                ids.append((encode(" " + text), b) if same else ((), ()))
            a, b = (tuple(chain.from_iterable(x)) for x in zip(*ids))
            counts = np.array([[len(x), len(y)] for x, y in ids], np.int64)
            if known.tokens > KEPT_TOKENS:
                known.forget()
            cuts_a, cuts_b = _cuts(np.array(a, np.int64), np.array(b, np.int64), sides)
            ends_a, ends_b = [*cuts_a[1:].tolist(), len(a)], [*cuts_b[1:].tolist(), len(b)]
            spans = [(a[i:j], b[k:m]) for i, j, k, m in zip(cuts_a.tolist(), ends_a, cuts_b.tolist(), ends_b)]
            windows = list(map(known.numbers.get, spans))
            for i, number in enumerate(windows):
                if number is None:
                    number = known.numbers.get(spans[i])
                    windows[i] = known.align(*spans[i]) if number is None else number
            # Every text begins with a blank, so it begins a window.
            bounds = np.searchsorted(cuts_a, np.concatenate(([0], np.cumsum(counts[:, 0]))))
            groups, n_groups, links = [], [], []
            for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = windows[i:j]
                groups.append(";".join(map(known.groups.__getitem__, own)))
                n_groups.append(groups[-1].count("|"))
                links.append(b"".join(map(known.links.__getitem__, own)))
            yield pa.record_batch(
                [
                    batch.column(0).slice(at, to - at),
                    pa.array(counts[:, 0]),
                    pa.array(counts[:, 1]),
                    pa.array(n_groups, pa.int64()),
                    pa.array([len(x) // wide for x in links], pa.int64()),
                    pa.array(groups, pa.large_string()).cast(pa.string()),
                    pa.array(links, pa.binary()),
                ],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )


def link_type(tokens_a: int, tokens_b: int) -> np.dtype:
    """Number type that holds an id pair: id of A x size of B + id of B."""
    return np.dtype("I" if tokens_a * tokens_b < 1 << 32 else "Q")


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the alignment of its whole text.

    Columns: ``key``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``;
    ``groups``, written as ids of A, '|', ids of B, with ',' between ids and ';'
    between groups; ``links``, the linked id pairs in order, packed for
    ``link_scores``.  Both tokenizers read the text with a blank before it.

    A text that is null or empty, or that a tokenizer changes, has no tokens:
    all counts are 0 and ``groups`` is empty.  Repeated rows stay, and other
    columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _aligned(batches, vocabularies), f"id {kind}, {counts}, groups string, links binary"
    )
    return found.withColumnRenamed("id", key)


def _pair_counts(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
        pairs, n = np.unique(links, return_counts=True)
        yield pa.record_batch([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])


def pair_counts(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """(pair, a, b, n, best) of every linked id pair: how many links of all
    texts hold it, and whether no other id of A has more links with ``b``."""
    size_a, size_b = max(vocabularies.merges.values()) + 1, vocabularies.pieces().get_piece_size()
    kind = link_type(size_a, size_b)
    counted = aligned.select("links").mapInArrow(lambda batches: _pair_counts(batches, kind), "pair bigint, n bigint")
    counted = stored(counted.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % size_b), "id-pairs")
    # One row per id of B, so never more than its vocabulary.
    most = F.broadcast(counted.groupBy("b").agg(F.max("n").alias("most")))
    return counted.join(most, "b").select(
        "pair", F.expr(f"pair div {size_b}").alias("a"), "b", "n", (F.col("n") == F.col("most")).alias("best")
    )


def link_scores(aligned: DataFrame, vocabularies: Vocabularies, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``aligned`` without ``links``, with ``n_best`` and ``count_sum``.

    A link counts as often as its id pair is linked in all texts; ``count_sum``
    adds these counts up.  ``n_best`` is the number of links whose count is the
    highest of their id of B.

    Every task gets the counts of the ``sent_pairs`` most frequent pairs.  What
    is left of a text's links is joined with the other counts.
    """
    spark = aligned.sparkSession
    aligned = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-texts")
    pairs = stored(pair_counts(aligned, vocabularies).select("pair", "n", "best"), "pair-counts")
    kind = link_type(max(vocabularies.merges.values()) + 1, vocabularies.pieces().get_piece_size())
    several = pairs.count() > sent_pairs
    sent = pairs.orderBy(F.desc("n"), "pair").limit(sent_pairs) if several else pairs
    table = sent.toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for batch in batches:
            sums = []
            for packed in batch.column(0).to_pylist():
                links = np.frombuffer(packed, kind).astype(np.int64)
                place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
                found = known[place] == links if len(known) else np.zeros(len(links), bool)
                place = place[found]
                sums.append((int(best[place].sum()), int(n[place].sum()), links[~found]))
            columns = list(zip(*sums)) or [()] * 3
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
            added = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.record_batch([*batch.columns[1:], *added], names=[*batch.schema.names[1:], "n_best", "count_sum", "rare"])

    kept = aligned.drop("links")
    schema = StructType(list(kept.schema.fields)).add("n_best", "long").add("count_sum", "long").add("rare", ArrayType(LongType()))
    scores = aligned.select("links", *kept.columns).mapInArrow(scored, schema)
    if several:
        scores = stored(scores, "link-scores")
        rare = scores.select("__row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("__row")
        rare = rare.agg(F.sum(F.col("best").cast("long")).alias("__best"), F.sum("n").alias("__sum"))
        more = {c: F.col(c) + F.coalesce(x, F.lit(0)) for c, x in (("n_best", "__best"), ("count_sum", "__sum"))}
        scores = scores.join(rare, "__row", "left").withColumns(more).drop("__best", "__sum")
    return scores.drop("__row", "rare")
