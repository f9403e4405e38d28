"""Find strings that a document shares with an earlier one, however many documents there are.

Comparing every document with every other is out of the question, so places
that can match are found first.  The smallest of the short grams in a window
is its anchor: equal windows have equal anchors, and neighbouring windows
mostly share theirs.  Only the anchors of all documents are shuffled, with a
hash of the segment that their windows span.  Most segments are settled by
that hash: an equal one in an earlier document covers the segment, an anchor
that no other document has rules it out.  The few others are compared by
their text, by the method that the caller brings.  Where very many of them
meet, around a passage that follows different texts, each window is looked up
by its hash instead, so that no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.buffers import WHITE_SPACE, Powers, SpanHash, anchors, byte_codes, mix, row_slices, slices, text_bytes, word_bounds
from emberflow.llm.frames import input_mb, map_batches, shuffle_width, unpacked
from emberflow.session import materialize

HASH_BYTES = 6  # of the anchor and of the segment, in the shuffle
SLICE_BYTES = 1 << 19  # texts whose anchors are found at once
PACKED_ANCHORS = 1 << 20  # anchors that a task packs at once
LARGE_GROUP = 2000  # segments with a common half that are compared by their text


@dataclass(frozen=True)
class Unit:
    """What a string consists of: words or bytes, the length that counts as a repeat and that of an anchor."""

    words: bool
    window: int
    gram: int

    def items(self, data: np.ndarray, offsets: np.ndarray, powers: Powers):
        """Hashes of all spans of items, where each row's items begin, and the bytes of each item."""
        codes = SpanHash(byte_codes(data), powers) if self.words else byte_codes(data)
        if not self.words:
            return SpanHash(codes, powers), offsets, None, None
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
        return SpanHash(codes.of(starts, ends), powers), first, starts, ends


#: Decides which windows of segments occur in a segment of an earlier document.
#: Takes the segments as bytes, their documents in order within each group, how
#: many windows each has, their groups and the window's length; returns one
#: truth value per window.
Matcher = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]

FIELDS = [("doc", "<i8"), ("begin", "<i4"), ("times", "<i4"), ("count", "<i4"), ("at", "<i4")]


def pack(hashes: list[np.ndarray], fields: dict[str, np.ndarray]) -> bytes:
    """Columns of anchors as one value: hashes cut to their length, the rest compressed."""
    cut = [h.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes() for h in hashes]
    rest = b"".join(np.diff(fields[name], prepend=0).astype(kind).tobytes() if name in ("doc", "begin")
                    else fields[name].astype(kind).tobytes() for name, kind in FIELDS)
    return b"".join(cut) + zstandard.compress(rest)


def unpack(n: int, value: bytes) -> list[np.ndarray]:
    hashes = []
    for part in range(2):
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :HASH_BYTES] = np.frombuffer(value, np.uint8, n * HASH_BYTES, part * n * HASH_BYTES).reshape(n, HASH_BYTES)
        hashes.append(wide.view("<u8").ravel())
    rest, at = zstandard.decompress(value[2 * n * HASH_BYTES:]), 0
    for name, kind in FIELDS:
        column = np.frombuffer(rest, kind, n, at).astype(np.int64)
        hashes.append(np.cumsum(column) if name in ("doc", "begin") else column)
        at += n * np.dtype(kind).itemsize
    return hashes


def slice_anchors(docs: np.ndarray, data: np.ndarray, offsets: np.ndarray, unit: Unit, powers: Powers) -> list[np.ndarray]:
    """Hashes of the anchors and segments of a slice of texts, and the columns of ``FIELDS``."""
    span, first, *_ = unit.items(data, offsets, powers)
    rows, anchor, begin, stop, key = anchors(span, first, unit.window, unit.gram)
    segment = span.of(begin, stop + unit.window - 1)
    # A text that repeats itself has the same segment again and again; such a run is one entry.
    same = np.zeros(len(key), bool)
    same[1:] = ((rows[1:] == rows[:-1]) & (segment[1:] == segment[:-1]) & (key[1:] == key[:-1])
                & (begin[1:] == stop[:-1]) & (stop[1:] - begin[1:] == stop[:-1] - begin[:-1]))
    heads = np.flatnonzero(~same)
    columns = [docs[rows], begin - first[rows], None, stop - begin, anchor - begin]
    columns = [np.diff(np.append(heads, len(key))) if c is None else c[heads] for c in columns]
    return [key[heads], segment[heads], *(c.astype(kind) for c, (_, kind) in zip(columns, FIELDS))]


def shuffled_anchors(texts: DataFrame, unit: Unit, buckets: int) -> DataFrame:
    """All anchors of all texts, packed by bucket: ``bucket, n, anchors``."""

    def packed(columns: list[np.ndarray]) -> pa.RecordBatch:
        key, segment, *fields = columns
        # Anchors are the smallest grams of their windows, so their own hashes crowd at the low end.
        bucket = (mix(key) >> np.uint64(48)).astype(np.int64) * buckets >> 16
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = [(b, order[ends[b]:ends[b + 1]]) for b in range(buckets) if ends[b] < ends[b + 1]]
        values = [pack([key[p], segment[p]], {name: c[p] for (name, _), c in zip(FIELDS, fields)}) for _, p in parts]
        return pa.record_batch(
            [pa.array([b for b, _ in parts], pa.int32()), pa.array([len(p) for _, p in parts], pa.int32()),
             pa.array(values, pa.binary())], names=["bucket", "n", "anchors"])

    def run(batches):
        powers, held = Powers(SLICE_BYTES), []
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column(1), SLICE_BYTES):
                held.append(slice_anchors(docs[row:], data, offsets, unit, powers))
                if sum(len(h[0]) for h in held) >= PACKED_ANCHORS:
                    yield packed([np.concatenate(c) for c in zip(*held)])
                    held = []
        if held:
            yield packed([np.concatenate(c) for c in zip(*held)])

    return map_batches(texts, "bucket int, n int, anchors binary", run).repartitionById(buckets, "bucket")


def settled(anchored: DataFrame, unit: Unit) -> DataFrame:
    """Segments that an earlier document has whole, and those that need a look at their text.

    Returns ``doc_id, begin, times, count, at, whole``.
    """

    def run(batches):
        parts = [unpack(n, value) for batch in batches
                 for n, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        if not parts:
            return
        key, segment, doc, begin, times, count, at = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        order = np.lexsort((doc, segment, key))
        key, segment, doc = key[order], segment[order], doc[order]
        new_key = np.append(True, key[1:] != key[:-1])
        new = new_key | np.append(True, segment[1:] != segment[:-1])
        keys, segments = np.flatnonzero(new_key), np.flatnonzero(new)
        group = np.cumsum(new_key) - 1
        whole = doc > doc[segments][np.cumsum(new) - 1]
        shared = np.minimum.reduceat(doc, keys) < np.maximum.reduceat(doc, keys)
        several = np.add.reduceat(new.astype(np.int64), keys) > 1
        wanted = np.flatnonzero(whole | (shared & several)[group])
        found = order[wanted]
        for low in range(0, len(found), 1 << 16):
            part = found[low:low + (1 << 16)]
            yield pa.record_batch(
                [pa.array(doc[wanted[low:low + (1 << 16)]]), *(pa.array(x[part].astype(np.int32)) for x in (begin, times, count, at)),
                 pa.array(whole[wanted[low:low + (1 << 16)]])], names=["doc_id", "begin", "times", "count", "at", "whole"])

    return map_batches(anchored, "doc_id long, begin int, times int, count int, at int, whole boolean", run)


def open_segments(asked: DataFrame, packed: DataFrame, unit: Unit) -> DataFrame:
    """The texts of segments, once for the half window before their anchor and once for that after it.

    Any window that holds the anchor holds one of the halves, so segments that
    match share a half.  Returns ``half, doc_id, begin, times, count, segment``.
    """
    names = ["begin", "times", "count", "at"]
    lists = asked.groupBy("doc_id").agg(F.collect_list(F.struct(*names)).alias("places"))
    side = (unit.window - unit.gram) // 2

    def run(batches):
        powers = Powers()
        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                texts = unpacked(batch.column(1))
                places = batch.column(2)
                for low, stop in row_slices(texts):
                    data, offsets = text_bytes(texts.slice(low, stop - low))
                    span, first, starts, ends = unit.items(data, offsets, powers)
                    part = places.slice(low, stop - low)
                    rows = np.repeat(np.arange(stop - low), part.value_lengths().to_numpy(zero_copy_only=False))
                    begin, times, count, at = (x.to_numpy().astype(np.int64) for x in part.flatten().flatten())
                    start = begin + first[rows]
                    end, anchor = start + count + unit.window - 1, start + at
                    raw = data.tobytes()
                    if unit.words:
                        cut = [b" ".join([raw[a:b] for a, b in zip(starts[s:e].tolist(), ends[s:e].tolist())])
                               for s, e in zip(start.tolist(), end.tolist())]
                    else:
                        cut = [raw[s:e] for s, e in zip(start.tolist(), end.tolist())]
                    text = pa.array(cut, pa.binary())
                    docs = batch.column(0).slice(low, stop - low).take(pa.array(rows))
                    for salt, left, right in ((0, anchor - side, anchor + unit.gram), (1, anchor, anchor + unit.gram + side)):
                        fits = np.flatnonzero((left >= start) & (right <= end))
                        half = span.of(left[fits], right[fits]) ^ np.uint64(salt)
                        chosen = pa.array(fits)
                        yield pa.record_batch(
                            [pa.array(half.view(np.int64)), docs.take(chosen),
                             *(pa.array(x[fits].astype(np.int32)) for x in (begin, times, count)), text.take(chosen)],
                            names=["half", "doc_id", "begin", "times", "count", "segment"])

    return map_batches(packed.join(lists, "doc_id"),
                       "half long, doc_id long, begin int, times int, count int, segment binary", run)


def compared(segments: DataFrame, unit: Unit, match: Matcher, width: int, limit: int = 1 << 20) -> DataFrame:
    """Spans of the segments that an earlier document has: ``doc_id, begin, end``."""

    def groups(batches):
        """Runs of rows that hold whole groups and about ``limit`` bytes."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column(5).nbytes for b in held) < limit:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            half = rows.column(0).to_numpy()
            last = int(np.searchsorted(half, half[-1]))
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        for rows in groups(batches):
            half, doc, begin, times, count = (rows.column(i).to_numpy() for i in range(5))
            heads = np.flatnonzero(np.append(True, half[1:] != half[:-1]))
            mixed = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
            keep = np.flatnonzero(np.repeat(mixed, np.diff(np.append(heads, len(half)))))
            if not len(keep):
                continue
            texts = rows.column(5).take(pa.array(keep)).to_pylist()
            doc, begin, times, count = (x[keep].astype(np.int64) for x in (doc, begin, times, count))
            hit = match(texts, doc, count, half[keep], unit.window)
            rows_of = np.repeat(np.arange(len(count)), count)
            window = np.arange(len(hit)) - (np.cumsum(count) - count)[rows_of]
            edge = np.append(True, rows_of[1:] != rows_of[:-1])
            opens = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
            closes = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False)))
            row = rows_of[opens]
            yield pa.record_batch(
                [pa.array(doc[row]), pa.array(begin[row] + window[opens]),
                 pa.array(begin[row] + (times[row] - 1) * count[row] + window[closes] + unit.window)],
                names=["doc_id", "begin", "end"])

    ordered = segments.repartition(width, "half").sortWithinPartitions("half", "doc_id")
    return map_batches(ordered, "doc_id long, begin long, end long", run)


def segment_windows(segments: DataFrame, unit: Unit) -> DataFrame:
    """Hashes of all windows of segments: ``doc_id, begin, times, count, at, window``."""

    def run(batches):
        powers = Powers()
        for batch in batches:
            for row, data, offsets in slices(batch.column(4), SLICE_BYTES):
                span, first, *_ = unit.items(data, offsets, powers)
                part = batch.slice(row, len(offsets) - 1)
                count = part.column(3).to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(rows)) - (np.cumsum(count) - count)[rows]
                start = first[rows] + at
                chosen = pa.array(rows)
                yield pa.record_batch(
                    [*(part.column(i).take(chosen) for i in range(4)), pa.array(at.astype(np.int32)),
                     pa.array(span.of(start, start + unit.window).view(np.int64))],
                    names=["doc_id", "begin", "times", "count", "at", "window"])

    return map_batches(segments.select("doc_id", "begin", "times", "count", "segment"),
                       "doc_id long, begin int, times int, count int, at int, window long", run)


def looked_up(segments: DataFrame, unit: Unit) -> DataFrame:
    """As :func:`compared`, by the first document of each window, however many segments share one."""
    windows = segment_windows(segments, unit)
    firsts = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("window", "first"))
    # All windows of a segment hold its anchor, so those that are repeats make up one span.
    return (windows.join(firsts, "window").where("first < doc_id").groupBy("doc_id", "begin", "times", "count")
            .agg(F.min("at").alias("low"), F.max("at").alias("high"))
            .select("doc_id", (F.col("begin").cast("long") + F.col("low")).alias("begin"),
                    (F.col("begin") + (F.col("times").cast("long") - 1) * F.col("count") + F.col("high") + unit.window).alias("end")))


def repeated_spans(texts: DataFrame, packed: DataFrame, unit: Unit, match: Matcher) -> DataFrame:
    """Spans of items covered by a window that also starts in a document with a smaller doc_id.

    Returns ``doc_id, spans``, a list of ``begin, end`` that may overlap, for
    documents that have any.  Rows without a doc_id are not compared.
    """
    spark = texts.sparkSession
    texts = texts.where(F.col("doc_id").isNotNull())
    width = shuffle_width(spark, input_mb(texts), 10)
    found = materialize(settled(shuffled_anchors(texts, unit, width), unit), "segments")
    known = found.where("whole").select(
        "doc_id", F.col("begin").cast("long").alias("begin"),
        (F.col("begin") + F.col("times").cast("long") * F.col("count") + (unit.window - 1)).alias("end"))
    segments = materialize(open_segments(found.where("NOT whole"), packed, unit), "open_segments")
    large = F.broadcast(segments.groupBy("half").count().where(F.col("count") > LARGE_GROUP).select("half"))
    rest = compared(segments.join(large, "half", "left_anti"), unit, match, width)
    # Most of these segments share both halves with others; their windows are needed once.
    crowded = looked_up(segments.join(large, "half", "left_semi").drop("half").distinct(), unit)
    return known.union(rest).union(crowded).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Whether each item of a slice lies in one of its row's spans."""
    change = np.zeros(int(first[-1]) + 1, np.int64)
    lengths = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    base = np.repeat(first[:-1], lengths)
    begin, end = (x.to_numpy() for x in spans.flatten().flatten())
    np.add.at(change, base + begin, 1)
    np.add.at(change, base + end, -1)
    return np.cumsum(change)[:-1] > 0
