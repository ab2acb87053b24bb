"""Whole batches of texts as NumPy arrays: words, hashes and seeded numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds memory.
RUN_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes between words: blank, tab and line ends.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and the
    last one ends.  Nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``size`` bytes each, or one longer text."""
    _, ends = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, to
        at = to


def word_spans(data: np.ndarray, text_ends: np.ndarray, between: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it.  Words don't reach over
    the end of a text."""
    inside = np.concatenate((~between[data], [False]))
    before = np.concatenate(([False], inside[:-1]))
    cuts = text_ends[text_ends < len(data)]
    starts = inside & ~before
    starts[cuts] = inside[cuts]
    ends = before & ~inside
    ends[cuts] = before[cuts]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with all bits well mixed (the splitmix64 finalizer)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are in order and don't
    overlap."""
    out = np.empty(len(starts), np.uint64)
    up, down = _powers(_BASE, 0), _powers(_BASE_INVERSE, 0)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + block, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        if len(up) < high - low + 1:
            size = max(high - low, min(block, len(data))) + 1
            up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mixed((sums[last] - sums[first]) * down[first])
        at = to
    return out
