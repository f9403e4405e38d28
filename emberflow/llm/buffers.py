"""Vectorised access to the texts of an Arrow batch.

The text operators read Arrow string buffers as byte arrays and find words,
word hashes and windows for a whole slice of documents at once.  Slices are
cut by size, so the memory of a task does not depend on how many rows a
batch holds; only a single document longer than a slice exceeds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the given inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def row_slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Yield ``(first row, end row)`` of runs of rows holding about ``limit`` bytes of text."""
    ends = np.append(0, np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64)))
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes."""
    for row, stop in row_slices(texts, limit):
        yield row, *text_bytes(texts.slice(row, stop - row))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self, least: int = SLICE_BYTES) -> None:
        self.least = least
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, self.least + 2)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
        return self.up, self.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray, powers: Powers) -> None:
        up, self.down = powers.upto(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Start and end of every word, and where each row's words begin.

    The third array has one entry more than there are rows: the words of row
    ``r`` are ``first[r]`` up to ``first[r + 1]``.
    """
    inside = ~separators[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def anchors(span: SpanHash, first: np.ndarray, window: int, gram: int):
    """Pick, for every window of ``window`` items in a row, its smallest ``gram``.

    Returns ``(row, anchor, begin, stop, key)``: windows starting at ``begin``
    up to ``stop`` (exclusive) all have the gram at ``anchor`` as their
    smallest.  The choice depends on a window's content alone, so equal
    windows anywhere have the same key at the same place.
    """
    n = int(first[-1])
    empty = np.zeros(0, np.int64)
    if n < window:
        return empty, empty, empty, empty, np.zeros(0, np.uint64)
    at = np.arange(n - gram + 1)
    keys = span.of(at, at + gram)
    place = np.uint64((1 << 26) - 1)
    least = (keys & ~place) | at.astype(np.uint64)
    width, wanted = 1, window - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    lengths = np.diff(first)
    row_of = np.repeat(np.arange(len(lengths)), lengths)
    begin = np.flatnonzero(first[1:][row_of[:n - window + 1]] >= at[:n - window + 1] + window)
    if not len(begin):
        return empty, empty, empty, empty, np.zeros(0, np.uint64)
    anchor = (least[begin] & place).astype(np.int64)
    rows = row_of[begin]
    new = np.ones(len(begin), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(begin)) - 1
    return rows[heads], anchor[heads], begin[heads], begin[last] + 1, keys[anchor[heads]]
