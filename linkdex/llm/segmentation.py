"""Distinct random segmentations of texts into SentencePiece pieces.

A text can be cut into vocabulary pieces in many ways; training on several of
them makes a model robust.  All ways form a lattice.  Every path through it
gets its log probability plus Gumbel noise, and the paths with the highest sums
are a sample without replacement.  The noise of a set of paths can be drawn for
its best member alone, so a best-first search over sets of paths (those that
leave a known path at a given point) finds the sample without listing paths.

Pieces follow a Zipf law over the order of the vocabulary.  Characters that it
lacks are spelled in byte pieces, so every text can be decoded exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex.llm.arrays import _BASE, _BASE_INVERSE, _powers, mixed, runs, span_hashes, text_bytes, uniform

_SPACE, _END = 0x20, 0xFF
_TABLE_SHIFT = np.uint64(44)
_RUN_BYTES = 1 << 19
_FIXED = float(1 << 30)
_UNUSED = -1e8  # scores of pieces that encoding never yields


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with a blank for the word mark.  ``keys`` are the hashes
    of all pieces and of all their beginnings, ``piece`` the id or -1.
    ``tables`` find a key's number; a key that another one has displaced from
    a table is in the next."""

    pieces: tuple[bytes, ...]
    log_weight: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray
    piece: np.ndarray
    tables: tuple[tuple[np.uint64, np.ndarray], ...]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Number of every key, -1 for unknown ones."""
        out = np.full(len(wanted), -1, np.int32)
        rest = np.arange(len(wanted))
        for factor, table in self.tables:
            slot = table[((wanted[rest] * factor) >> _TABLE_SHIFT).astype(np.int64)]
            hit = self.keys[slot] == wanted[rest]
            out[rest[hit]] = slot[hit]
            rest = rest[~hit]
        return out


def _tables(keys: np.ndarray) -> tuple[tuple[np.uint64, np.ndarray], ...]:
    out, left = [], np.arange(len(keys), dtype=np.int32)
    while len(left):
        factor = mixed(np.array([len(out) + 1]))[0] | np.uint64(1)
        slot = ((keys[left] * factor) >> _TABLE_SHIFT).astype(np.int64)
        table = np.zeros(1 << (64 - int(_TABLE_SHIFT)), np.int32)
        table[slot] = left
        out.append((factor, table))
        left = left[table[slot] != left]
    return tuple(out)


def load_vocabulary(path: str | None = None, exponent: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default the file
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = model.get_piece_size()
    pieces, byte_ids, usable = [b""] * n, np.zeros(256, np.int64), {}
    for i in range(n):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            pieces[i] = bytes([int(name[3:5], 16)])
            byte_ids[pieces[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i)):
            pieces[i] = name.replace("▁", " ").encode()
            if (model.get_score(i) > _UNUSED or pieces[i] == b" ") and b" " not in pieces[i][1:]:
                usable[pieces[i]] = i
    rank = np.full(n, float(n))
    ids = np.array(sorted(usable.values(), key=lambda i: -model.get_score(i)), dtype=np.int64)
    rank[ids] = np.arange(1, len(ids) + 1)
    weight = -exponent * np.log(rank)
    found = {}
    for text, i in usable.items():
        for k in range(1, len(text)):
            found.setdefault(text[:k], -1)
        found[text] = i
    up = _powers(_BASE, max(map(len, found)))
    keys = np.array([int(((np.frombuffer(t, np.uint8).astype(np.uint64) + np.uint64(1)) * up[: len(t)]).sum()) for t in found], np.uint64)
    return Vocabulary(
        tuple(pieces),
        weight - np.log(np.exp(weight).sum()),
        byte_ids,
        keys,
        np.array(list(found.values()), np.int64),
        _tables(keys),
    )


@dataclass
class Lattice:
    """All pieces that fit into a list of words.  Nodes are byte places; each
    word ends with an extra node.  Edges are sorted by their first node."""

    data: np.ndarray
    word_start: np.ndarray
    first_edge: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    log_chance: np.ndarray  # in units of 1 / _FIXED, whose sums are exact in any order
    others: np.ndarray  # chance of the other edges at the node, exactly 0 if there are none
    upto: np.ndarray  # chance of an edge and those before it at its node

    def draw(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        """A random edge out of every node."""
        edge = self.first_edge[node]
        on = np.flatnonzero(u > self.upto[edge])
        while len(on):
            edge[on] += 1
            on = on[u[on] > self.upto[edge[on]]]
        return edge


def lattice(words: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """``words`` holds the bytes of all words, each followed by an end byte."""
    n = len(words)
    up, down = _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((words.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    lead = words & 0xC0 != 0x80
    at = np.flatnonzero(lead & (words != _END))
    width = np.select([words < 0x80, words < 0xE0, words < 0xF0], [1, 2, 3], 4)
    known = np.zeros(n, bool)
    source, target, piece, length = [], [], [], 0
    while len(at):
        length += 1
        at = at[at + length <= n]
        wanted = (sums[at + length] - sums[at]) * down[at]
        slot = vocabulary.find(wanted)
        hit = slot >= 0
        at, slot = at[hit], slot[hit]
        ids = vocabulary.piece[slot]
        full = ids >= 0
        source.append(at[full])
        target.append(at[full] + length)
        piece.append(ids[full])
        known[at[full][width[at[full]] == length]] = True
    # Characters without a piece of their own: one edge for each byte.
    character = np.maximum.accumulate(np.where(lead, np.arange(n), 0))
    spelled = np.flatnonzero(~known[character] & (words != _END))
    source.append(spelled)
    target.append(spelled + 1)
    piece.append(vocabulary.byte_ids[words[spelled]])
    # Sorted by node without a sort: each list has a node once at most.  Long
    # pieces go first; they are the likeliest, so draws end early.
    first = np.zeros(n + 2, np.int64)
    np.cumsum(np.bincount(np.concatenate(source), minlength=n + 1), out=first[1:])
    free, edges = first[:-1].copy(), np.empty((3, first[-1]), np.int32)
    for lists in zip(source[::-1], target[::-1], piece[::-1]):
        edges[:, free[lists[0]]] = lists
        free[lists[0]] += 1
    source, target, piece = edges
    del sums, up, down, known, character, free, edges, spelled

    # Log weight of all paths from a node to the end of its word, from the end back.
    ends = np.flatnonzero(words == _END)
    left = ends[np.searchsorted(ends, source)] - source
    # Small integers are sorted in linear time.
    by_left = np.argsort(left.astype(np.int16) if len(left) and left.max() < 1 << 15 else left, kind="stable")
    steps = np.searchsorted(left[by_left], np.arange(1, (left.max() if len(left) else 0) + 2))
    total, weight = np.zeros(n + 1), vocabulary.log_weight[piece]
    for a, b in zip(steps[:-1], steps[1:]):
        if a < b:
            edges = by_left[a:b]
            value, own = weight[edges] + total[target[edges]], source[edges]
            begin = np.flatnonzero(np.diff(own, prepend=-1))
            top = np.maximum.reduceat(value, begin)
            sizes = np.diff(np.append(begin, len(own)))
            total[own[begin]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, sizes)), begin))
    chance = np.exp(weight + total[target] - total[source])
    # Summed node by node, so that a word's numbers don't depend on its neighbours.
    upto, rank = chance.copy(), np.arange(len(source)) - first[source]
    edges, i = np.flatnonzero(rank == 1), 1
    while len(edges):
        upto[edges] += upto[edges - 1]
        i += 1
        edges = edges[edges + 1 < len(rank)] + 1
        edges = edges[rank[edges] == i]
    upto[first[1:][np.diff(first) > 0] - 1] = 1.0
    others = np.where(np.diff(first)[source] > 1, np.maximum(1 - chance, 0), 0)
    return Lattice(words, starts, first, target, piece, chance, np.rint(np.log(np.maximum(chance, 1e-300)) * _FIXED).astype(np.int64), others, upto)


def sample_segmentations(texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For every text, up to ``samples`` distinct segmentations as (piece ids,
    log probability, log inclusion probability), best noise first."""
    data, ends = text_bytes(texts)
    full = np.diff(ends) > 0
    # Every text that isn't empty gets a blank in front, as the model expects.
    data = np.insert(data, ends[:-1][full], _SPACE)
    ends = ends + np.concatenate(([0], np.cumsum(full)))
    out: list[list[tuple[np.ndarray, float, float]]] = [[] if f else [(np.empty(0, np.int32), 0.0, 0.0)] for f in full]
    if not len(data):
        return out
    begins = np.flatnonzero(data == _SPACE)
    stops = np.append(begins[1:], len(data))
    _, sample, word = np.unique(span_hashes(data, begins, stops), return_index=True, return_inverse=True)
    sizes = stops[sample] - begins[sample]
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = np.full(int((sizes + 1).sum()), _END, np.uint8)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words[np.repeat(starts, sizes) + inside] = data[np.repeat(begins[sample], sizes) + inside]
    net = lattice(words, starts, vocabulary)
    # What to add to a place in the texts to get its node.
    shift = starts[word] - begins
    text_of = np.searchsorted(ends, begins, "right") - 1

    def walk(edges: np.ndarray, place: np.ndarray, which: np.ndarray, turn: int) -> None:
        """Continue paths from ``place`` in the words ``which`` to their ends."""
        salt = mixed(seeds + np.uint64(turn))
        while len(place):
            u = uniform(mixed(salt[text_of[which]] + (place - ends[text_of[which]]).astype(np.uint64)))
            node = place + shift[which]
            edge = net.draw(node, u)
            edges[place] = edge
            place = place + net.target[edge] - node
            going = place < stops[which]
            place, which = place[going], which[going]

    last = np.searchsorted(begins, ends[1:])
    docs = np.flatnonzero(full)
    noise = {int(d): -np.log(-np.log(uniform(mixed(seeds[d : d + 1] ^ np.uint64(0xA5A5)))[0])) for d in docs}
    paths, open_sets = [], {int(d): [] for d in docs}
    origin = {int(d): (int(ends[d]), ()) for d in docs}  # where a path left its parent, and edges ruled out there
    edges = np.full(len(data), -1, np.int64)
    walk(edges, begins.copy(), np.arange(len(begins)), 0)
    found: dict[int, list[tuple[np.ndarray, float]]] = {int(d): [] for d in docs}
    for turn in range(1, samples + 1):
        paths.append(edges)
        places = np.flatnonzero(edges >= 0)
        chosen = edges[places]
        reached = np.concatenate(([0], np.cumsum(net.log_chance[chosen])))
        bounds = np.searchsorted(places, ends)
        # Sets of paths that leave this one: at any piece with an alternative,
        # but not before the point where this path left its own parent.
        begin = np.full(len(texts), len(data))
        for d, (place, _) in origin.items():
            begin[d] = place
        live = np.flatnonzero((net.others[chosen] > 1e-12) & (places >= np.repeat(begin, np.diff(bounds))))
        live_bounds = np.searchsorted(live, bounds)
        of = np.repeat(np.arange(len(texts)), np.diff(live_bounds))
        rest = net.others[chosen[live]]
        for d, (place, ruled_out) in origin.items():
            i = live_bounds[d]
            if ruled_out and i < live_bounds[d + 1] and places[live[i]] == place:
                rest[i] -= net.chance[list(ruled_out)].sum()
        rest = np.where(rest > 1e-12, rest, 0)
        salt = mixed(seeds + np.uint64(turn << 32))
        wait = -np.log(uniform(mixed(salt[of] + (places[live] - ends[of]).astype(np.uint64))))
        bar = np.array([-noise.get(d, 0.0) for d in range(len(texts))])
        with np.errstate(divide="ignore"):
            score = -np.logaddexp(bar[of], np.log(wait / rest) - (reached[live] - reached[bounds[of]]) / _FIXED)
        keep = samples + 1 - turn
        for d, (place, ruled_out) in origin.items():
            a, b = int(bounds[d]), int(bounds[d + 1])
            found[d].append((net.piece[chosen[a:b]].astype(np.int32), float((reached[b] - reached[a]) / _FIXED)))
            a, b = int(live_bounds[d]), int(live_bounds[d + 1])
            own = score[a:b]
            if keep == 1:
                best = [int(own.argmax())] if len(own) else []
            else:
                best = np.argpartition(-own, keep - 1)[:keep] if len(own) > keep else range(len(own))
            sets = open_sets[d]
            for i in best:
                if rest[a + i] > 0:
                    at = int(places[live[a + i]])
                    out_there = (*(ruled_out if at == place else ()), int(chosen[live[a + i]]))
                    sets.append((float(own[i]), turn - 1, at, out_there))
            sets.sort(reverse=True)
            del sets[keep:]
        if turn == samples:
            break
        # Take the best open set of every text and complete a path in it.
        edges = np.full(len(data), -1, np.int64)
        origin, resume, resumed, later = {}, [], [], []
        for d, sets in open_sets.items():
            if not sets:
                continue
            noise[d], parent, place, ruled_out = sets.pop(0)
            own = int(np.searchsorted(begins, place, "right")) - 1
            node = place + int(shift[own])
            options = np.arange(net.first_edge[node], net.first_edge[node + 1])
            chance = np.where(np.isin(options, ruled_out), 0, net.chance[options])
            u = uniform(mixed(seeds[d : d + 1] + np.uint64((turn << 40) + 1)))[0] * chance.sum()
            edge = int(options[min(int(np.searchsorted(np.cumsum(chance), u)), int(np.flatnonzero(chance)[-1]))])
            edges[ends[d] : place] = paths[parent][ends[d] : place]
            edges[place] = edge
            origin[d] = (place, ruled_out)
            next_place = place + int(net.target[edge]) - node
            if next_place < stops[own]:
                resume.append(next_place)
                resumed.append(own)
            later.append(np.arange(own + 1, last[d]))
        if not origin:
            break
        which = np.concatenate([np.array(resumed, np.int64), *later])
        walk(edges, np.concatenate([np.array(resume, np.int64), begins[which[len(resume) :]]]), which, turn)
    for d in map(int, docs):
        # The noise of the best path that was left out decides how likely each path was to get in.
        limit = open_sets[d][0][0] if open_sets[d] else -np.inf
        for ids, log_probability in found[d]:
            x = log_probability - limit
            included = 0.0 if x > 30 else (x if x < -30 else float(np.log(-np.expm1(-np.exp(x)))))
            out[d].append((ids, log_probability, included))
    return out


_FOUND = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("log_probability", T.DoubleType()),
        T.StructField("log_inclusion", T.DoubleType()),
    ]
)


def segment_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", samples: int = 2, seed: int = 7) -> DataFrame:
    """``docs`` with ``segmentations``: up to ``samples`` distinct ones.

    Each has the piece ``ids``, its ``log_probability`` and the log of the
    probability that such a sample includes it.  The noise depends on ``seed``
    and ``key`` only, so reruns agree.  Texts with fewer segmentations have
    them all; an empty text has one without pieces; a null text has none.  An
    existing column ``segmentations`` is replaced.
    """
    docs = docs.drop("segmentations")
    place = docs.columns.index(text) + 1

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = mixed(batch.column(0).to_numpy().view(np.uint64))
            for at, to in runs(batch.column(place), _RUN_BYTES):
                texts = batch.column(place).slice(at, to - at)
                rows = sample_segmentations(texts, seeds[at:to], vocabulary, samples)
                rows = [row if known else [] for row, known in zip(rows, texts.is_valid().to_pylist())]
                flat = [s for row in rows for s in row]
                sizes = np.cumsum([0, *(len(s[0]) for s in flat)], dtype=np.int32)
                ids = pa.array(np.concatenate([s[0] for s in flat]) if flat else np.empty(0), pa.int32())
                scores = np.array([s[1:] for s in flat], dtype=float).reshape(-1, 2)
                each = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(sizes), ids), pa.array(scores[:, 0]), pa.array(scores[:, 1])], names=_FOUND.names
                )
                found = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)], dtype=np.int32)), each)
                kept = [c.slice(at, to - at) for c in batch.columns[1:]]
                yield pa.record_batch([*kept, found], names=[*batch.schema.names[1:], "segmentations"])

    seeded = docs.select(F.xxhash64(F.lit(seed), F.col(key).cast("string")), *docs.columns)
    schema = T.StructType([*docs.schema.fields, T.StructField("segmentations", T.ArrayType(_FOUND))])
    return seeded.mapInArrow(segment, schema)


def decoder(vocabulary: Vocabulary):
    """A column function from piece ids to text, the inverse of encoding."""
    sizes = np.array([len(p) for p in vocabulary.pieces])
    begins = np.cumsum(sizes) - sizes
    letters = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        ids = column.flatten()
        rows = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        text = []
        # Some hundred thousand pieces at a time bound the memory.
        at = 0
        while at < len(rows) - 1:
            to = max(at + 1, int(np.searchsorted(rows, rows[at] + 500_000, "right")) - 1)
            own = ids[int(rows[at]) : int(rows[to])].to_numpy(zero_copy_only=False)
            length = sizes[own]
            ends = np.concatenate(([0], np.cumsum(length)))
            data = letters[np.arange(ends[-1]) + np.repeat(begins[own] - ends[:-1], length)].tobytes()
            cuts = ends[rows[at : to + 1] - rows[at]]
            # The blank in front of a text is the model's, not the text's.
            text += [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
            at = to
        return pa.array(text, pa.string(), mask=np.asarray(column.is_null()))

    return decode


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an array of piece ids."""
    return decoder(vocabulary)(ids)
