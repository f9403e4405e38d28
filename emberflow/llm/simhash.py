"""Groups of documents whose SimHash fingerprints are almost equal, compared around the words of a covering code.

The 64 bits are cut into two blocks of 23 and one of 18.  If two fingerprints
differ in at most four bits, they agree in the short block or differ in at
most one bit of a long one.  The words of the perfect Golay code are the
anchors of a long block: every block value lies within three bits of one.
Each fingerprint goes to every anchor within that radius plus one, so two
that are close meet at the anchor nearest to either.  Only fingerprints of
the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.components import connected_components
from emberflow.llm.frames import documents, map_batches
from emberflow.session import materialize

SEED = 42
MOST_DIFFERENT = 4
LONG_BLOCK, RADIUS = 23, 3
GOLAY = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code
SHINGLES = 1 << 16  # hashed at a time
CELLS = 1 << 22  # of a table of differences
CROWDED = 20_000


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text: each bit is set if it is in over half of the shingle hashes."""
    joined = b" ".join((text or "").encode().lower().split())  # both know only ASCII letters and blanks
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    starts, ends = starts[:max(1, len(starts) - words + 1)], ends[min(words, len(ends)) - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES):
        spans = zip(starts[at:at + SHINGLES].tolist(), ends[at:at + SHINGLES].tolist())
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(np.int64)[0])


def fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and fingerprint of every text."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "value"])

    return map_batches(texts, "doc_id long, value long", run)


class Anchors:
    """The code words within ``RADIUS + 1`` bits of any 23-bit value."""

    def __init__(self) -> None:
        rest = [1]
        while len(rest) < LONG_BLOCK:
            rest.append(rest[-1] << 1 ^ GOLAY * (rest[-1] >> 10))
        self.rest = np.array(rest)
        flips = [np.array(bits, int) for n in range(RADIUS + 2) for bits in combinations(range(LONG_BLOCK), n)]
        left = np.array([np.bitwise_xor.reduce(self.rest[bits]) for bits in flips])
        order = np.argsort(left, kind="stable")
        self.flips = np.array([int((1 << bits).sum()) for bits in flips])[order]
        self.first = np.searchsorted(left[order], np.arange((1 << 11) + 1))

    def near(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and code word for each anchor near each value."""
        left = np.zeros(len(values), np.int64)
        for bit, rest in enumerate(self.rest):
            left ^= (values >> bit & 1) * rest
        count = self.first[left + 1] - self.first[left]
        rows = np.repeat(np.arange(len(values)), count)
        flip = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) + self.first[left][rows]
        return rows, values[rows] ^ self.flips[flip]


def at_anchors(values: DataFrame) -> DataFrame:
    """Every distinct fingerprint once for each of its anchors."""

    def run(batches):
        anchors, mask = Anchors(), (1 << LONG_BLOCK) - 1
        for batch in batches:
            value = batch.column(0).to_numpy()
            for block in range(2):
                rows, words = anchors.near(value >> LONG_BLOCK * block & mask)
                yield pa.record_batch([pa.array(words | block << LONG_BLOCK), pa.array(value[rows])],
                                      names=["anchor", "value"])
            rest = value >> 2 * LONG_BLOCK & (1 << 64 - 2 * LONG_BLOCK) - 1
            yield pa.record_batch([pa.array(rest | 2 << LONG_BLOCK), batch.column(0)], names=["anchor", "value"])

    return map_batches(values, "anchor long, value long", run)


def split_crowded(placed: DataFrame, most: int) -> DataFrame:
    """Deal the fingerprints of crowded anchors to ``part``s; close ones still share a part.

    Of five pieces of the fingerprint, at most four hold a difference, so a
    part for each value of each piece brings every close pair together.
    There are fewer than 300,000 anchors at any number of documents.
    """
    crowded = placed.groupBy("anchor").count().where(F.col("count") > most).select("anchor", F.lit(True).alias("crowded"))
    pieces = [F.shiftright("value", 13 * i).bitwiseAND(0x1FFF) + (i + 1) * 0x2000 for i in range(5)]
    return (placed.join(crowded, "anchor", "left")
            .select("anchor", "value", F.explode(F.when(F.col("crowded"), F.array(*pieces))
                                                 .otherwise(F.array(F.lit(0).cast("long")))).alias("part")))


def stars(values: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups linked by close fingerprints, each as its first value and the others.

    What has joined a group isn't compared with later values again, so a
    large group of near copies takes few comparisons.
    """
    while len(values) > 1:
        root, reached, values = values[0], values[:1], values[1:]
        members = []
        while len(reached) and len(values):
            close = np.zeros(len(values), bool)
            step = max(1, CELLS // len(values))
            for at in range(0, len(reached), step):
                close |= (np.bitwise_count(reached[at:at + step, None] ^ values) <= most).any(0)
            reached, values = values[close], values[~close]
            members.append(reached)
        if members and len(members[0]):
            yield root, np.concatenate(members)


def close_pairs(parts: DataFrame, most: int) -> DataFrame:
    """Links ``a, b`` that join up the close fingerprints of each part of each anchor."""

    def run(batches):
        def linked(keys, values):
            bounds = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for begin, end in zip(np.append(0, bounds), np.append(bounds, len(keys))):
                if end - begin > 1:
                    for root, members in stars(values[begin:end].view(np.uint64), most):
                        yield np.full(len(members), root).view(np.int64), members.view(np.int64)

        def links(keys, values):
            found = list(linked(keys, values))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

        open_keys, open_values = [], []  # the last group goes on in the next batch
        for batch in batches:
            keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            values = batch.column(2).to_numpy()
            last = int(np.argmax((keys == keys[-1]).all(1)))
            if last or open_keys and (open_keys[-1][-1] != keys[0]).any():
                yield from links(np.concatenate([*open_keys, keys[:last]]), np.concatenate([*open_values, values[:last]]))
                open_keys, open_values = [], []
            open_keys.append(keys[last:])
            open_values.append(values[last:])
        if open_keys:
            yield from links(np.concatenate(open_keys), np.concatenate(open_values))

    ordered = (parts.select("anchor", "part", "value").repartition("anchor", "part")
               .sortWithinPartitions("anchor", "part", "value"))
    return map_batches(ordered, "a long, b long", run)


def simhash_groups(docs: DataFrame, words: int = 4, most: int = MOST_DIFFERENT, crowded: int = CROWDED) -> DataFrame:
    """Group documents that are linked by fingerprints differing in at most ``most`` bits (0 to 4).

    Takes ``doc_id, text``; other columns are ignored.  Words are separated by
    white space, ASCII letters count in lower case, and every shingle of
    ``words`` words counts as often as it occurs; a shorter text is one
    shingle.  A text that is null or has no word has the fingerprint zero and
    is linked like any other.  Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id reachable by links, itself included.  Rows that share a doc_id
    are each judged by their own text; rows without one link others, but have
    no component_id themselves.
    """
    if not 0 <= most <= MOST_DIFFERENT:
        raise ValueError(f"fingerprints can be compared up to {MOST_DIFFERENT} differing bits")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    own = materialize(fingerprints(texts, words), "simhash")
    distinct = own.groupBy("value").agg(F.min("doc_id").alias("first"))
    links = close_pairs(split_crowded(at_anchors(distinct.select("value")), crowded), most)
    groups = connected_components(materialize(links.distinct(), "close_fingerprints")).withColumnRenamed("node", "value")
    members = distinct.join(groups, "value", "left").withColumn("root", F.coalesce("root", "value"))
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return (own.join(members.select("value", "root").join(named, "root").select("value", "component_id"), "value")
            .select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with fingerprints of four-word shingles that differ in at most four bits."""
    return simhash_groups(documents(spark, folder))
