"""Fingerprints of documents from which their differences can be recovered.

A fingerprint is an invertible Bloom lookup sketch of the pieces of a
document's paragraphs: each piece's digest is added to three cells.
Subtracting the cells of two versions leaves only the pieces in which they
differ, and these can be read off one by one from cells that hold a single
piece.  If the cells are too few for the differences, both versions are
sketched again with more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import WHITE_SPACE, Powers, SpanHash, byte_codes, mix, row_slices, text_bytes, word_bounds
from emberflow.llm.frames import documents, map_batches

PRINTED = 12  # cells of the fingerprint that is returned
CELLS = 96  # cells of the first comparison; each retry has four times as many
PIECE_WORDS = 4  # mean length of a piece
SALTS = np.array([0xA5A5, 0x5A5A5A, 0xC3C3C3C3], np.uint64)
_SMALLEST = -(1 << 63)


def pieces(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Row and digest of every piece of each text.

    Pieces end with paragraphs and after words chosen by their hash, so a
    change moves no piece but those it touches.  Together they hold every
    byte of the text.  Equal pieces of one text are told apart by number.
    """
    span = SpanHash(byte_codes(data), powers)
    starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
    cut = np.append(False, span.of(starts, ends)[:-1] % np.uint64(PIECE_WORDS) == 0)[:len(starts)]
    lines = np.cumsum(data == 10)[starts]
    cut[1:] |= lines[1:] != lines[:-1]
    inner = starts[cut & (np.arange(len(starts)) != np.repeat(first[:-1], np.diff(first)))]
    begin = np.sort(np.concatenate([inner, offsets[:-1][np.diff(offsets) > 0]]))
    rows = np.searchsorted(offsets, begin, side="right") - 1
    digests = span.of(begin, np.append(begin[1:], len(data)))
    order = np.lexsort((digests, rows))
    rows, digests = rows[order], digests[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
    heads = np.flatnonzero(new)
    number = np.arange(len(rows)) - np.repeat(heads, np.diff(np.append(heads, len(rows))))
    return rows, mix(digests + number.astype(np.uint64))


class Sketch:
    """Cells of many rows: how many digests each has, their sum and the sum of their checks."""

    def __init__(self, rows: np.ndarray, digests: np.ndarray, n: int, cells: int) -> None:
        self.cells = cells
        self.counts, self.sums, self.checks = np.zeros(n * cells, np.int64), *np.zeros((2, n * cells), np.uint64)
        self.add(rows, digests, np.ones(len(rows), np.int64))

    def add(self, rows: np.ndarray, digests: np.ndarray, times: np.ndarray) -> None:
        third = self.cells // 3
        for part, salt in enumerate(SALTS):
            at = rows * self.cells + part * third + (mix(digests ^ salt) % np.uint64(third)).astype(np.int64)
            np.add.at(self.counts, at, times)
            np.add.at(self.sums, at, digests * times.view(np.uint64))
            np.add.at(self.checks, at, mix(digests) * times.view(np.uint64))

    def subtract(self, other: Sketch) -> None:
        self.counts -= other.counts
        self.sums -= other.sums
        self.checks -= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover digests until no cell holds just one: their rows, themselves, and 1 or -1 for the side."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero(np.abs(self.counts) == 1)
            side = self.counts[at]
            digests = self.sums[at] * side.view(np.uint64)
            at = at[single := mix(digests) * side.view(np.uint64) == self.checks[at]]
            if not len(at):
                return tuple(np.concatenate(x) for x in zip(*found))
            rows, digests, side = at // self.cells, digests[single], side[single]
            order = np.lexsort((digests, rows))
            rows, digests, side = rows[order], digests[order], side[order]
            new = np.append(True, (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1]))
            found.append((rows[new], digests[new], side[new]))
            self.add(rows[new], digests[new], -side[new])

    def unread(self) -> np.ndarray:
        """Whether each row still has digests that could not be recovered."""
        return ((self.counts != 0) | (self.sums != 0)).reshape(-1, self.cells).any(axis=1)


def differences(left: tuple, right: tuple, n: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """How many digests only the left and only the right side of each row has."""
    only = np.zeros((2, n), np.int64)
    todo = np.arange(n)
    while len(todo):
        place = np.full(n, -1)
        place[todo] = np.arange(len(todo))
        own, other = ((place[rows[keep]], digests[keep]) for rows, digests in (left, right) for keep in [place[rows] >= 0])
        sketch = Sketch(*own, len(todo), cells)
        sketch.subtract(Sketch(*other, len(todo), cells))
        rows, _, side = sketch.peel()
        for part, sign in enumerate((1, -1)):
            only[part, todo] = np.bincount(rows[side == sign], minlength=len(todo))
        todo = todo[sketch.unread()]
        cells *= 4
    return only[0], only[1]


def likeness(left: tuple, right: tuple, n: int) -> np.ndarray:
    """Share of the pieces of both texts of each row that they have in common."""
    own, other = differences(left, right, n)
    common = np.bincount(left[0], minlength=n) - own
    total = common + own + other
    return np.where(total > 0, common / np.maximum(total, 1), 1.0)


def printed(parts: tuple, n: int) -> list[str]:
    sketch = Sketch(*parts, n, PRINTED)
    cells = np.column_stack([x.reshape(n, PRINTED).view(np.uint64) for x in (sketch.counts, sketch.sums)])
    raw = cells.astype("<u8").tobytes()
    return [raw[at:at + 16 * PRINTED].hex() for at in range(0, len(raw), 16 * PRINTED)]


def with_next(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id, in groups that each end with a copy of the first row of the next one."""
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(_SMALLEST)))
    cuts = docs.approxQuantile("place", [i / (2 * width) for i in range(1, 2 * width)], 0.1 / width)
    placed = Bucketizer(splits=[-np.inf, *sorted(set(cuts)), np.inf], inputCol="order", outputCol="part").transform(
        docs.withColumn("order", F.col("place").cast("double"))).drop("order")
    heads = sorted((r["part"], r["head"]) for r in placed.groupBy("part").agg(F.max("place").alias("head")).collect())
    guests = spark.createDataFrame(
        [(head, heads[(at + 1) % len(heads)][0]) for at, (_, head) in enumerate(heads)], "place long, part double")
    last = (docs.where(F.col("place").isin([head for _, head in heads])).join(F.broadcast(guests), "place")
            .select("doc_id", "text", "place", "part", F.lit(True).alias("guest")))
    return (placed.select("doc_id", "text", "place", "part", F.lit(False).alias("guest")).union(last)
            .repartition(width, "part").sortWithinPartitions("part", "guest", F.desc("place"), "text")
            .select("doc_id", "text", "guest"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare both with each other and with the next text.

    Takes ``doc_id, text``; other columns are ignored.  The edited text has its
    last third replaced by the beginning of the next document by descending
    doc_id; the last document is followed by the first.  Returns one row per
    input row: ``doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text is empty, and two empty texts are
    alike.  Rows without a doc_id come last; rows that share one are ordered
    by text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if not texts.take(1):
        return texts.select("doc_id", F.lit(0).cast("long").alias("n_chars"), F.col("text").alias("edited"),
                            F.lit("").alias("fingerprint"), F.lit("").alias("edited_fingerprint"),
                            F.lit(0.0).alias("near_edited"), F.lit(0.0).alias("near_next"))

    def run(batches):
        powers, held = Powers(), []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            held = [rows.slice(rows.num_rows - 1)]
            for row, stop in row_slices(rows.column(1).slice(0, rows.num_rows - 1)):
                n = stop - row
                text = rows.column(1).slice(row, n + 1).to_pylist()
                edited = [own[:len(own) - len(own) // 3] + after[:len(own) // 3] for own, after in zip(text, text[1:])]
                own = pieces(*text_bytes(rows.column(1).slice(row, n + 1)), powers)
                new = pieces(*text_bytes(pa.array(edited, pa.string())), powers)
                this, after = ((own[0][keep] - shift, own[1][keep]) for shift, keep in ((0, own[0] < n), (1, own[0] > 0)))
                result = pa.record_batch(
                    [rows.column(0).slice(row, n), pa.array([len(t) for t in text[:-1]], pa.int64()),
                     pa.array(edited, pa.string()), pa.array(printed(this, n)), pa.array(printed(new, n)),
                     pa.array(likeness(this, new, n)), pa.array(likeness(this, after, n))],
                    names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                yield result.filter(pa.array([not guest for guest in rows.column(2).slice(row, n).to_pylist()]))

    return map_batches(with_next(texts), "doc_id long, n_chars long, edited string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double", run)


def version_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    return compare_versions(documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
