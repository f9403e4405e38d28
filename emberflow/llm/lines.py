"""Repeated lines: levelled sorted runs of line hashes, and documents without their repeats.

The runs work like the levels of a log-structured store.  Each batch of
documents adds one sorted run of ``(line hash, documents holding it, last
such document)``; once a level has enough runs they are merged into one run
of the next level.  A batch finds the lines that are new in it by an
anti-join with the few runs, however many batches came before.  Documents
come in descending order, so the batch in which a line is new holds the
document that keeps it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.frames import documents
from emberflow.session import materialize, scratch_path

KEY = ["high", "low"]
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without surrounding white space, its ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def key_hash(key: Column) -> Column:
    """128 bits that stand for a key: two 64-bit hashes of differently prefixed text."""
    return F.struct(F.xxhash64(key).alias("high"), F.xxhash64(F.lit("low"), key).alias("low"))


class LineRuns:
    """Sorted runs of line hashes in a folder, merged level by level."""

    def __init__(self, spark: SparkSession, fanout: int = 4) -> None:
        self.spark, self.fanout = spark, fanout
        self.path = scratch_path(spark, "line_runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.path}/{self.written}"
        self.written += 1
        run.sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add one batch of ``(doc_id, high, low)``, with each line once per document, as a run.

        Returns the rows of that run whose line is in no earlier one.
        """
        earlier = self.totals() if self.written else None
        self._write(lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)
        run = self.spark.read.parquet(self.levels[0][-1])
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merge(merged), level + 1)
            level += 1
        return run if earlier is None else run.join(earlier, KEY, "left_anti")

    def _merge(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy(*KEY)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def totals(self) -> DataFrame:
        """One row for each line hash of all batches so far."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if len(paths) == 1 else self._merge(paths)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove lines that many documents share, except from the last document holding them.

    Takes ``doc_id, text``; other columns are ignored.  A line counts by its
    key (``line_key``); keys shorter than ``min_chars`` code points or found
    in fewer than ``min_docs`` documents stay.  Returns one row per input
    row: ``doc_id``, ``n_lines`` and ``n_dropped``, and ``kept``, the other
    lines joined by line feeds.  A null or empty text is one empty line.
    Rows without a doc_id keep all lines and count for no key; rows that
    share a doc_id count as documents of their own and lose the same lines.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long_keys = F.filter(F.transform(F.split("text", "\n", -1), line_key), lambda k: F.char_length(k) >= min_chars)
    lines = materialize(
        texts.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(F.array_distinct(F.transform(long_keys, key_hash))).alias("key"))
        .select("doc_id", "key.*"), "lines")
    cuts = lines.approxQuantile("doc_id", [at / batches for at in range(batches)], 0.01)[1:]
    runs, new, above = LineRuns(spark), [], F.lit(True)
    for cut in [*sorted({int(cut) for cut in cuts}, reverse=True), None]:
        within = F.lit(True) if cut is None else F.col("doc_id") >= cut
        new.append(runs.add(lines.where(above & within)))
        above = F.lit(True) if cut is None else F.col("doc_id") < cut
    keepers = reduce(DataFrame.union, new).select(*KEY, "last_doc")
    repeated = runs.totals().where(F.col("n_docs") >= min_docs).select(*KEY).join(keepers, KEY)
    dropped = (lines.join(repeated, KEY).where(F.col("doc_id") < F.col("last_doc"))
               .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("dropped")))
    split = F.split("text", "\n", -1)
    stays = F.filter(split, lambda line: (F.char_length(line_key(line)) < min_chars)
                     | ~F.array_contains(F.col("dropped"), key_hash(line_key(line))))
    return (texts.join(dropped, "doc_id", "left")
            .select("doc_id", F.size(split).cast("long").alias("n_lines"), "text",
                    F.when(F.col("dropped").isNotNull(), stays).alias("stays"))
            .select("doc_id", "n_lines",
                    F.coalesce(F.col("n_lines") - F.size("stays"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.coalesce(F.array_join("stays", "\n"), "text").alias("kept")))


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the lines it shares with at least four others."""
    return drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
