"""Remove byte strings that an earlier document has, by expanding intervals of a suffix array.

The suffixes of all texts in a block are sorted.  Neighbours that differ in
their first byte bound the first intervals.  Each further step extends all
strings by one byte to the left through the Burrows-Wheeler transform, which
shows the neighbours with a common prefix of that length.  It ends at the
minimum length of a repeat: what is still together then is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import row_slices, text_bytes
from emberflow.llm.frames import documents, map_batches, packed_texts, unpacked
from emberflow.llm.repeats import Unit, covered, repeated_spans


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``length`` bytes."""
    rank = np.ndarray(len(data), ">u8", np.append(data, np.zeros(7, np.uint8)).tobytes(), 0, (1,)).astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(rank, kind="stable")
        if known >= length:
            return order
        ordered = rank[order]
        place = np.empty(len(data), np.uint64)
        place[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])).astype(np.uint64)
        after = np.append(place[known:], np.zeros(min(known, len(data)), np.uint64))
        rank = (place << np.uint64(32)) | after
        known *= 2


def repeated_intervals(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and whether each differs from the one before it within ``length`` bytes."""
    order = suffix_order(data, length)
    row_of = np.empty(len(data), np.int64)
    row_of[order] = np.arange(len(data))
    first = data[order]
    apart = np.append(True, first[1:] != first[:-1])  # common prefix of 0 bytes
    # Row of each suffix without its first byte: the inverse of extending it to the left.
    rest = np.append(row_of[1:], 0)[order]
    together = np.flatnonzero(~apart)
    low, high = np.minimum(rest[together - 1], rest[together]), np.maximum(rest[together - 1], rest[together])
    for _ in range(1, length):
        bounds = np.cumsum(apart, dtype=np.int32)
        split = bounds[low] != bounds[high]
        if not split.any():
            break
        apart[together[split]] = True
        together, low, high = together[~split], low[~split], high[~split]
    return order, apart


def match_bytes(texts: list[bytes], docs: np.ndarray, counts: np.ndarray, groups: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each text an earlier document has."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # a byte that UTF-8 never uses
    order, apart = repeated_intervals(data, window)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    at = np.arange(int(counts.sum())) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    owner = np.full(len(data), np.iinfo(np.int64).max)
    owner[at] = np.repeat(docs, counts)
    heads = np.flatnonzero(apart)
    earliest = np.empty(len(data), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(data))))
    return earliest[at] < owner[at]


def drop_repeated_bytes(docs: DataFrame, window: int = 50, gram: int = 20) -> DataFrame:
    """Remove every byte that lies in ``window`` bytes which an earlier document has too.

    Takes ``doc_id, text``; other columns are ignored.  Texts count as UTF-8;
    earlier means a smaller doc_id, strings never reach across documents, and
    they are judged on the texts as given, not on what is left of them.
    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans``,
    the number of separate removed runs, and ``kept``, the other bytes.  A
    null text is empty.  Rows without a doc_id are kept whole; rows that share
    one do not count as earlier than each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = packed_texts(texts)
    spans = repeated_spans(texts, packed, Unit(words=False, window=window, gram=gram), match_bytes)

    def run(batches):
        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                unpacked_texts = unpacked(batch.column(1))
                for low, stop in row_slices(unpacked_texts):
                    data, offsets = text_bytes(unpacked_texts.slice(low, stop - low))
                    gone = covered(batch.column(2).slice(low, stop - low), offsets)
                    opens = gone & ~np.append(False, gone[:-1])
                    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
                    opens[begins] = gone[begins]
                    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
                    left = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
                    yield pa.record_batch(
                        [batch.column(0).slice(low, stop - low), pa.array(np.diff(offsets)), pa.array(total(gone)),
                         pa.array(total(opens)),
                         pa.Array.from_buffers(pa.binary(), stop - low, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(packed.join(spans, "doc_id", "left"),
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", run)


def byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the strings of 50 bytes that an earlier one has."""
    return drop_repeated_bytes(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
