"""Join documents whose sets of word shingles overlap, with rare-first prefix filtering.

All sets are put into one order, rarest shingles first.  Two sets that are
similar enough must then share a shingle within a short prefix, so only
prefixes are joined.  Sizes, the positions of the shared shingle and counts
of the remaining shingles rule out most other pairs before any is compared.
Equal sets are joined once, through their first document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import (LOWER, SLICE_BYTES, WHITE_SPACE, Powers, SpanHash, byte_codes, mix, slices,
                                   text_bytes, word_bounds)
from emberflow.llm.components import connected_components
from emberflow.llm.frames import documents, map_batches, packed_texts, unpacked
from emberflow.session import materialize, ship_package

SLOTS = 1 << 19  # counters of the rarity table, 2 MB at any size of corpus
BLOCK = 1 << 10
BINS = 128  # hash ranges whose shingles are counted for each document
ORDERS = 8  # orders of documents from which shingles take their second leader


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of each text, ordered by both."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
    hashes = SpanHash(SpanHash(byte_codes(data), powers).of(starts, ends), powers)
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(starts))
    stop = np.minimum(at + words, first[1:][rows])
    full = (stop - at == words) | (at == first[:-1][rows])
    at, stop, rows = at[full], stop[full], rows[full]
    values = hashes.of(at, stop)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], values[new]


def rarity_table(texts: DataFrame, words: int) -> np.ndarray:
    """How many documents have shingles in each slot of a table of fixed size.

    The counts only set the order of shingles.  Any order gives the same
    result, so shingles may share a slot.
    """

    def count(batches):
        powers, table = Powers(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(1)):
                _, values = shingle_sets(data, offsets, words, powers)
                table += np.bincount((values % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        blocks = [zstandard.compress(block.tobytes()) for block in table.reshape(-1, BLOCK)]
        yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())],
                              names=["block", "counts"])

    def add(blocks: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zstandard.decompress(c), np.int64) for c in blocks["counts"])
        return pd.DataFrame({"block": blocks["block"].iloc[:1], "counts": [total.tobytes()]})

    ship_package(texts.sparkSession)
    blocks = (map_batches(texts, "block int, counts binary", count)
              .groupBy("block").applyInPandas(add, "block int, counts binary").toPandas())
    table = np.zeros((SLOTS // BLOCK, BLOCK), np.int64)
    for block, counts in zip(blocks["block"], blocks["counts"]):
        table[block] = np.frombuffer(counts, np.int64)
    return table.ravel().astype(np.float32)


def prefixes(texts: DataFrame, rarity: np.ndarray, words: int, percent: int) -> DataFrame:
    """Size, digest, prefix and counts by hash range of every document's set."""
    rarity = texts.sparkSession.sparkContext.broadcast(rarity)

    def run(batches):
        powers = Powers()
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                rows, values = shingle_sets(data, offsets, words, powers)
                n = np.bincount(rows, minlength=len(offsets) - 1)
                first = np.append(0, np.cumsum(n))
                digests = [np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(salt)))) for salt in (1, 2)]
                bins = np.bincount(rows * BINS + (values % np.uint64(BINS)).astype(np.int64), minlength=len(n) * BINS)
                order = np.lexsort((values, rarity.value[(values % np.uint64(SLOTS)).astype(np.int64)], rows))
                keep = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
                place = np.arange(len(rows)) - first[rows]
                prefix = values[order][place < keep[rows]].view(np.int64)
                lists = lambda ends, flat: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(n)), pa.array(n),
                     *(pa.array((d[first[1:]] - d[first[:-1]]).view(np.int64)) for d in digests),
                     lists(np.append(0, np.cumsum(keep)), prefix),
                     lists(np.arange(len(n) + 1) * BINS, bins.astype(np.int32))],
                    names=["doc_id", "n", "high", "low", "prefix", "bins"])

    return map_batches(texts, "doc_id long, n long, high long, low long, prefix array<long>, bins array<int>", run)


def enough(common: Column, percent: int) -> Column:
    """Whether sets of sizes n and m with so many common shingles are similar enough."""
    return (100 + percent) * common >= percent * (F.col("n") + F.col("m"))


def near(percent: int) -> Column:
    """The bounds that sizes, and positions of the first common shingle, set to a pair."""
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & enough(
        F.least(F.col("n") - F.col("at"), F.col("m") - F.col("to")), percent)


def allowed(percent: int) -> Column:
    """Whether counts of shingles by hash range leave room for enough common ones."""
    common = F.aggregate(F.zip_with("bins", "others", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return enough(common, percent)


def overlapping(pairs: DataFrame, packed: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, from their texts."""
    texts = (pairs.join(packed.select(F.col("doc_id").alias("a"), F.col("packed").alias("left")), "a")
             .join(packed.select(F.col("doc_id").alias("b"), F.col("packed").alias("right")), "b")
             .select("a", "b", "left", "right"))

    def parts(batch):
        """Rows whose texts come to about a slice once they are unpacked."""
        size = zstandard.frame_content_size
        ends = np.cumsum([size(a) + size(b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())])
        for same in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1):
            yield batch.slice(same[0], len(same))

    def run(batches):
        powers = Powers()
        for whole in batches:
            for batch in parts(whole) if whole.num_rows else ():
                both = pa.concat_arrays([unpacked(batch.column(2)), unpacked(batch.column(3))])
                n = batch.num_rows
                rows, values = shingle_sets(*text_bytes(both), words, powers)
                size = np.bincount(rows, minlength=2 * n)
                pair = rows % n
                order = np.lexsort((values, pair))
                pair, values = pair[order], values[order]
                common = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (values[1:] == values[:-1])], minlength=n)
                yield batch.select(["a", "b"]).filter(
                    pa.array(100 * common >= percent * (size[:n] + size[n:] - common)))

    return map_batches(texts, "a long, b long", run)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Takes ``doc_id, text``; other columns are ignored.  Words are separated by
    white space, ASCII letters count in lower case, and a text of fewer than
    ``words`` words is one shingle.  Two documents are linked if their sets
    have at least ``percent`` per cent of their union in common.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable by links, itself included.  A text that is null
    or has no word has an empty set and is linked with nothing, as is a row
    without a doc_id; rows that share a doc_id are linked if one of them is.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = materialize(prefixes(texts, rarity_table(texts, words), words, percent), "shingle_sets")
    digest = ["high", "low", "n"]
    classes = materialize(
        sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy(*digest)
        .agg(F.min(F.struct("doc_id", "prefix", "bins")).alias("first")).select(*digest, "first.*"), "set_classes")

    tokens = classes.select("doc_id", "n", F.posexplode("prefix").alias("at", "token"))
    own = F.struct("doc_id", "n", "at")
    drawn = F.xxhash64("doc_id", F.pmod("token", F.lit(ORDERS)))
    leaders = (tokens.groupBy("token")
               .agg(F.min(own).alias("leader"), F.min(F.struct(drawn.alias("order"), own.alias("own"))).alias("second"),
                    F.max("doc_id").alias("last"))
               .where(F.col("leader.doc_id") < F.col("last")).select("token", "leader", F.col("second.own").alias("second")))
    tokens = materialize(tokens.join(leaders, "token"), "shared_prefixes")
    active = tokens.select("doc_id").distinct()

    packed = materialize(packed_texts(texts).join(active, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "packed_texts")
    bins = classes.select("doc_id", "n", "bins")

    # A first round compares each document only with two that have the shingle:
    # the first one, and one that is first in another order.  That joins up
    # large groups of near copies in a number of pairs that grows with the
    # group, not with its square, also where many are too far from the first
    # text.  The second round takes all pairs that are still apart.
    starred = (tokens.select("doc_id", F.col("n").alias("m"), F.col("at").alias("to"),
                             F.explode(F.array("leader", "second")).alias("leader"))
               .where(F.col("doc_id") != F.col("leader.doc_id"))
               .select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b"),
                       "leader.n", "leader.at", "m", "to"))
    compared = materialize(
        starred.where(near(percent)).select("a", "b").distinct()
        .join(bins.select(F.col("doc_id").alias("a"), "n", "bins"), "a")
        .join(bins.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("bins").alias("others")), "b")
        .where(allowed(percent)).select("a", "b"), "first_pairs")
    links = materialize(overlapping(compared, packed, words, percent), "first_links")
    roots = connected_components(links).withColumnRenamed("node", "doc_id")
    rooted = materialize(
        tokens.select("token", "doc_id", "n", "at").join(roots, "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id")), "rooted_prefixes")
    mixed = (rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where(F.col("low") < F.col("high")).select("token"))
    # Only few shingles are left, so their documents can carry the counts into
    # the join, which then puts out no pair that these rule out.
    rooted = materialize(rooted.join(mixed, "token", "left_semi").join(bins.select("doc_id", "bins"), "doc_id"), "mixed_prefixes")
    apart = (rooted.select("token", F.col("doc_id").alias("a"), "n", "at", "root", "bins")
             .join(rooted.select("token", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("at").alias("to"),
                                 F.col("root").alias("other"), F.col("bins").alias("others")), "token")
             .where((F.col("a") < F.col("b")) & (F.col("root") != F.col("other")) & near(percent) & allowed(percent)))
    rest = apart.select("a", "b").distinct().join(compared, ["a", "b"], "left_anti")
    groups = connected_components(links.union(overlapping(rest, packed, words, percent)))
    group_of = (classes.select(*digest, F.col("doc_id").alias("node")).join(groups, "node", "left")
                .select(*digest, F.coalesce("root", "node").alias("component_id")))
    return (sets.select("doc_id", *digest).join(group_of, digest, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have nine in ten of their three-word shingles in common."""
    return similar_groups(documents(spark, folder), words=3, percent=90)
