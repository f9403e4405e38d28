"""Find benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A document
contains a window only if it contains all of the window's shingles, so it is
enough to join on one: the shingle that is rarest in the documents.  The
few places where a document has it are then compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import (LOWER, NOT_ALPHANUMERIC, Powers, SpanHash, byte_codes, slices,
                                   word_bounds)
from emberflow.llm.frames import documents, map_batches
from emberflow.session import materialize

SHINGLE = 3
SLOTS = 1 << 24  # entries of the filter that documents are scanned with: 2 MB at any size of benchmark


def scan(texts: pa.Array, powers: Powers):
    """Yield ``(first row, bytes, word starts, word ends, first word of each row, hashes)`` per slice."""
    for row, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets, NOT_ALPHANUMERIC)
        yield row, data, starts, ends, first, SpanHash(SpanHash(byte_codes(data), powers).of(starts, ends), powers)


def shingles(hashes: SpanHash, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the ``size`` word shingles that lie within one row."""
    at = np.arange(max(0, int(first[-1]) - size + 1))
    row_end = np.repeat(first[1:], np.diff(first))[:len(at)]
    at = at[at + size <= row_end]
    return at, hashes.of(at, at + size).view(np.int64)


def item_windows(items: DataFrame, words: int) -> DataFrame:
    """The windows of all items with their shingles: ``item_id, n, window, offset, size, shingle``."""

    def run(batches):
        powers = Powers()
        for batch in batches:
            out: list[tuple] = []
            for row, data, starts, ends, first, hashes in scan(batch.column(1), powers):
                text = data.tobytes()
                for r in range(len(first) - 1):
                    begin, stop = int(first[r]), int(first[r + 1])
                    n = min(words, stop - begin)
                    if not n:
                        continue
                    size = min(SHINGLE, n)
                    for at in range(begin, stop - n + 1):
                        window = b" ".join(text[s:e] for s, e in zip(starts[at:at + n], ends[at:at + n]))
                        places = np.arange(at, at + n - size + 1)
                        for offset, h in enumerate(hashes.of(places, places + size).view(np.int64).tolist()):
                            out.append((batch.column(0)[row + r].as_py(), n, window, offset, size, h))
            columns = list(zip(*out)) or [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int64()))],
                names=["item_id", "n", "window", "offset", "size", "shingle"])

    return map_batches(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")),
                       "item_id long, n int, window binary, offset int, size int, shingle long", run)


def slot_filter(frame: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A fixed-size bit table of the shingles of ``frame``, and the shingle sizes that occur."""
    slots = (frame.select(F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot"), "size").distinct()
             .toPandas())
    bits = np.zeros(SLOTS, bool)
    bits[slots["slot"].to_numpy(np.int64)] = True
    return np.packbits(bits), sorted(map(int, slots["size"].unique()))


def matches(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & (SLOTS - 1)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def shingle_counts(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the documents have each shingle that passes the filter."""

    def run(batches):
        powers = Powers()
        for batch in batches:
            for *_, first, hashes in scan(batch.column(1), powers):
                for size in sizes:
                    found = shingles(hashes, first, size)[1]
                    values, counts = np.unique(found[matches(bits, found)], return_counts=True)
                    yield pa.record_batch([pa.array(values), pa.array(counts)], names=["shingle", "count"])

    return (map_batches(docs, "shingle long, count long", run)
            .groupBy("shingle").agg(F.sum("count").alias("count")))


def places(docs: DataFrame, bits: np.ndarray, sizes: list[int], words: int) -> DataFrame:
    """One row per document: its number of words, and each place that passes the filter.

    A place has the shingle's hash, the position of its first word, the words
    around it joined by spaces, and how many of those lie before it.
    """
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.string())])

    def run(batches):
        powers = Powers()
        for batch in batches:
            for row, data, starts, ends, first, hashes in scan(batch.column(1), powers):
                at, found = [np.concatenate(x) for x in zip(*(shingles(hashes, first, size) for size in sizes))]
                hit = matches(bits, found)
                at, found = at[hit], found[hit]
                order = np.argsort(at, kind="stable")
                at, found = at[order], found[order]
                rows = np.searchsorted(first, at, side="right") - 1
                low = np.maximum(at - words + 1, first[rows])
                high = np.minimum(at + words, first[rows + 1])
                text = data.tobytes()
                around = [b" ".join(text[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist()))
                          for a, b in zip(low.tolist(), high.tolist())]
                values = pa.StructArray.from_arrays(
                    [pa.array(found), pa.array(at - first[rows]), pa.array((at - low).astype(np.int32)),
                     pa.array(around, pa.binary()).cast(pa.string())], fields=list(place))
                n = np.diff(first)
                bounds = np.searchsorted(rows, np.arange(len(n) + 1)).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(row, len(n)), pa.array(n),
                                       pa.ListArray.from_arrays(pa.array(bounds), values)],
                                      names=["doc_id", "n_words", "places"])

    return map_batches(docs, "doc_id long, n_words long, "
                       "places array<struct<shingle: long, at: long, before: int, around: string>>", run)


def find_contamination(docs: DataFrame, items: DataFrame, words: int = 13) -> DataFrame:
    """Words of each document that lie in a benchmark window of ``words`` words.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Words are runs of ASCII letters, digits and any other characters beyond
    ASCII, with ASCII letters in lower case.  An item with fewer words is one
    window; a text that is null or has no word has none and is in nothing.
    Returns one row per ``doc_id``: ``doc_id``, ``n_words``, ``n_hit`` and
    ``items``, the distinct item ids found, sorted as strings.  Rows that
    share a doc_id each keep their row, with the hits of all of them.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    windows = materialize(item_windows(items, words), "item_windows")
    counts = shingle_counts(texts.select("doc_id", "text"), *slot_filter(windows))
    rarest = materialize(
        windows.join(counts, "shingle").groupBy("item_id", "n", "window")
        .agg(F.min(F.struct("count", "shingle", "offset", "size")).alias("key"), F.count("*").alias("present"))
        .where(F.col("present") >= F.col("n") - F.col("key.size") + 1)  # all its shingles occur somewhere
        .select("item_id", "n", F.col("window").cast("string").alias("window"), "key.*"), "item_prefixes")
    bits, sizes = slot_filter(rarest)
    found = materialize(places(texts, bits, sizes or [1], words), "window_places")
    start = F.col("before") - F.col("offset")
    hits = (found.select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*")
            .join(rarest, "shingle")
            .where((start >= 0)
                   & (F.array_join(F.slice(F.split("around", " "), F.greatest(start, F.lit(0)) + 1, F.col("n")), " ")
                      == F.col("window")))
            .select("doc_id", "item_id", "n", (F.col("at") - F.col("offset")).alias("begin")))
    by_doc = (hits.groupBy("doc_id", "begin").agg(F.max("n").alias("n"), F.collect_set("item_id").alias("items"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "n")).alias("spans"),
                                     F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    # Sorted spans add the part of each that lies beyond the end of those before it.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda total, span: F.struct(
            F.greatest(total["end"], span["begin"] + span["n"]).alias("end"),
            (total["hit"] + F.greatest(F.lit(0), span["begin"] + span["n"] - F.greatest(total["end"], span["begin"])))
            .alias("hit")))["hit"]
    none = F.array().cast("array<string>")
    return (found.select("doc_id", "n_words")
            .join(by_doc.select("doc_id", covered.alias("n_hit"),
                                F.array_sort(F.col("items").cast("array<string>")).alias("items")), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items")))


def is_contaminated(share: int = 20):
    """True where at least one word in ``share`` lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    return find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
