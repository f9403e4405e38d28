"""Tokens and word counts over text lines.

Lines split on the single space U+0020 with Java ``String.split`` rules:
trailing empty tokens dropped, leading and inner ones kept as the empty
word.  Counting is a grouped count, pre-aggregated map-side, so the most
common word (often a tenth of all tokens) costs one row per map partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberflow.functions.text import java_split
from emberflow.session import materialize, ship_package


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``<keep>, pos, word`` (``pos`` from 0 within the line)."""
    return lines.select(*keep, F.posexplode(java_split(F.col(value), " ")).alias("pos", "word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, count`` over all lines; the counts sum to the number of tokens."""
    words = lines.select(F.explode(java_split(F.col(value), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


_SUMMARY = T.StructType([T.StructField("word", T.StringType()),
                         T.StructField("count", T.LongType()),
                         T.StructField("tokens", T.LongType())])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarize_partition(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            summary = _prune(summary.add(words.value_counts(), fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64"),
                            "tokens": 0})
        # One extra row carries the partition's token count.
        out = pd.concat([out, pd.DataFrame({"word": [None], "count": [0], "tokens": [total]})])
        yield out
    return run


def frequent_words(lines: DataFrame, support: float = 0.001, error: float = 0.0002,
                   value: str = "value") -> DataFrame:
    """Words with count at least ``support * N`` and approximate counts, in bounded memory.

    Each partition keeps a Misra-Gries summary of ``k = ceil(1/error)``
    counters (memory bounded by ``k`` plus one Arrow batch); summaries are
    merged by summing and one more reduction.  Every estimate undercounts by
    less than ``error * N``, so reporting estimates of at least
    ``(support - error) * N`` returns every word with true count
    ``>= support * N`` and none below ``(support - 2 * error) * N``.
    """
    k = int(math.ceil(1.0 / error))
    words = lines.select(F.explode(java_split(F.col(value), " ")).alias("word"))
    ship_package(lines.sparkSession)
    partials = words.mapInPandas(_summarize_partition(k), _SUMMARY)
    merged = partials.groupBy("word").agg(F.sum("count").alias("count"), F.sum("tokens").alias("tokens"))
    # The merged summaries hold at most k rows per map partition; cut their
    # lineage (a table in the shared checkpoint folder) so the two scalars
    # below and the result do not rerun the token pass.
    merged = materialize(merged, "word_summaries")
    n = merged.agg(F.sum("tokens")).first()[0] or 0
    counted = merged.where(F.col("word").isNotNull())
    # The (k+1)-th largest merged count is subtracted from every counter.
    kth = counted.select("count").orderBy(F.col("count").desc()).offset(k).limit(1).first()
    cut = int(kth[0]) if kth is not None else 0
    estimate = (F.col("count") - F.lit(cut)).cast("long")
    return (counted.withColumn("count_estimate", estimate)
            .where((F.col("count_estimate") > 0)
                   & (F.col("count_estimate") >= F.lit((support - error) * n)))
            .select("word", "count_estimate"))
