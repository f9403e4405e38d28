"""Tumbling windows over event time (epoch seconds) and processing time.

Windows are half-open, aligned to the epoch (plus an optional offset), and
exist only when they hold a row.  All window results are plain grouped
aggregates, so Spark combines partial results map-side before the shuffle:
a hot sensor or a busy window costs one row per map partition, not one row
per reading, in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.order import hottest_struct


LEAST, MOST = -(1 << 63), (1 << 63) - 1


def clamped_add(value: Column | str, more: Column | int, end: int = MOST) -> Column:
    """Sum of two longs, or ``end`` if it lies beyond the range of a long; null stays null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.try_add(value, more if isinstance(more, Column) else F.lit(more).cast("long")),
                      F.when(value.isNotNull(), F.lit(end)))


def clamped_difference(value: Column | str, less: Column | str) -> Column:
    """Difference of two longs, or the end of a long's range that it lies beyond; null stays null."""
    value, less = (F.col(c) if isinstance(c, str) else c for c in (value, less))
    return F.coalesce(F.try_subtract(value, less), F.when(value > less, F.lit(MOST)).when(value < less, F.lit(LEAST)))


def _into_window(ts: Column, size: int, offset: int) -> Column:
    """Seconds from the start of the window that holds ``ts``."""
    return F.pmod(F.pmod(ts, F.lit(size)) - offset % size, F.lit(size))


def event_window_start(ts: Column | str, size: int, offset: int = 0) -> Column:
    """Start of the ``size``-second window holding ``ts``: the largest ``k*size + offset`` <= ts.

    The first and last window that a long can name are cut off where its range ends.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return clamped_add(ts, -_into_window(ts, size, offset), LEAST)


def with_event_window(df: DataFrame, size: int, offset: int = 0,
                      time_col: str = "timestamp") -> DataFrame:
    ts = F.col(time_col)
    return (df.withColumn("window_start", event_window_start(ts, size, offset))
              .withColumn("window_end", clamped_add(ts, size - _into_window(ts, size, offset))))


def with_processing_window(df: DataFrame, duration: str = "5 seconds",
                           time_col: str = "arrival_time") -> DataFrame:
    """Add ``window_start``/``window_end`` timestamps of the tumbling window of ``time_col``."""
    w = F.window(time_col, duration)
    return (df.withColumn("_w", w)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .drop("_w"))


def window_hottest(df: DataFrame, keys: list[str], ties: str = "first",
                   payload: tuple[str, ...] = ("seq", "timestamp", "temperature")) -> DataFrame:
    """Whole hottest row per ``keys`` group (NaN highest; ``ties`` picks first or last seq)."""
    best = F.max(hottest_struct(list(payload), ties=ties)).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload]))


def window_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count, min, max and mean temperature per group (NaN counts highest; a NaN mean stays NaN)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"))


def window_first_and_max(df: DataFrame, keys: list[str]) -> DataFrame:
    """Seq and timestamp of each group's first row (smallest seq) with the group's highest temperature."""
    first = F.min(F.struct("seq", "timestamp")).alias("_first")
    return (df.groupBy(*keys).agg(first, F.max("temperature").alias("max_temperature"))
              .select(*keys, F.col("_first.seq").alias("seq"), F.col("_first.timestamp").alias("timestamp"),
                      "max_temperature"))
