"""Per-reading running operators over readings in arrival (``seq``) order.

All of them emit one row per input row, as a keyed stream operator does,
and all run on :func:`emberflow.operators.scan.keyed_scan`, so no key is
ever held by a single task.  Inputs carry ``seq, id, timestamp,
temperature``; callers drop rows with a null timestamp or temperature first
where the job asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.functions.order import hottest_struct
from emberflow.operators.scan import (
    DEFAULT_ROWS_PER_BUCKET, Bucketing, Previous, RecentList, RowNumber, RunningMax,
    keyed_scan)
from emberflow.operators.windows import LEAST, clamped_add


def hottest_so_far(df: DataFrame, keys: tuple[str, ...] = ("id",), ties: str = "first",
                   bucketing: Bucketing | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each row, the whole hottest row of its key up to and including it.

    NaN counts above every number; ``ties="first"`` keeps the smaller seq.
    Output: ``seq, <keys>, best_seq, best_timestamp, best_temperature``.
    """
    best = hottest_struct(["seq", "timestamp", "temperature"], ties=ties)
    scanned = keyed_scan(df, list(keys), [RunningMax("best", best)],
                         bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    return scanned.select(
        "seq", *keys,
        F.col("best.seq").alias("best_seq"),
        F.col("best.timestamp").alias("best_timestamp"),
        F.col("best.temperature").alias("best_temperature"))


def max_so_far(df: DataFrame, keys: tuple[str, ...] = ("id",),
               bucketing: Bucketing | None = None,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each row, its own timestamp and its key's highest temperature so far.

    Once a key has seen NaN its maximum stays NaN.
    Output: ``seq, <keys>, timestamp, max_temperature``.
    """
    scanned = keyed_scan(df, list(keys), [RunningMax("max_temperature", F.col("temperature"))],
                         bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    return scanned.select("seq", *keys, "timestamp", "max_temperature")


def number_by_key(df: DataFrame, keys: tuple[str, ...] = ("id",), name: str = "count",
                  bucketing: Bucketing | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, order: str = "seq") -> DataFrame:
    """Number each key's rows 1, 2, 3... in ``order`` (copies take consecutive numbers).

    With ``keys=()`` the numbering runs over all rows in arrival order.
    """
    scanned = keyed_scan(df, list(keys), [RowNumber(name)], order=order,
                         bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    return scanned


def recent_history(df: DataFrame, keys: tuple[str, ...] = ("id",), limit: int = 10,
                   value: str = "temperature", name: str = "history",
                   bucketing: Bucketing | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each row, ``value`` of its key's up to ``limit`` previous rows, oldest first."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return keyed_scan(df, list(keys), [RecentList(name, F.col(value), limit)],
                      bucketing=bucketing, rows_per_bucket=rows_per_bucket)


def jump_alerts(df: DataFrame, keys: tuple[str, ...] = ("id",), threshold: float = 10.0,
                bucketing: Bucketing | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows whose temperature differs from the key's previous row by more than ``threshold``.

    Every row becomes the next "previous", alert or not.  A difference of
    exactly ``threshold`` or NaN on either side gives no alert.
    Output: ``seq, <keys>, timestamp, previous, current``.
    """
    scanned = keyed_scan(df, list(keys), [Previous("previous", F.col("temperature"))],
                         bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    cur, prev = F.col("temperature"), F.col("previous")
    alert = (prev.isNotNull() & ~F.isnan(prev) & ~F.isnan(cur)
             & (F.abs(cur - prev) > F.lit(threshold)))
    return scanned.where(alert).select("seq", *keys, "timestamp", "previous",
                                       cur.alias("current"))


def count_window_average(df: DataFrame, keys: tuple[str, ...] = ("id",), size: int = 2,
                         bucketing: Bucketing | None = None,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Mean temperature of each key's consecutive, non-overlapping groups of ``size`` rows.

    An incomplete last group gives nothing.  Output: ``<keys>, window_index,
    first_seq, last_seq, avg_temperature``.
    """
    if size == 2:  # the row before completes a pair, so no second shuffle is needed
        scans = [RowNumber("_n"), Previous("_before", F.struct("seq", "temperature"))]
        scanned = keyed_scan(df, list(keys), scans, bucketing=bucketing, rows_per_bucket=rows_per_bucket)
        return scanned.where(F.col("_n") % 2 == 0).select(
            *keys, (F.col("_n") / 2 - 1).cast("long").alias("window_index"), F.col("_before.seq").alias("first_seq"),
            F.col("seq").alias("last_seq"), ((F.col("_before.temperature") + F.col("temperature")) / 2).alias("avg_temperature"))
    numbered = number_by_key(df, keys, "_n", bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    grouped = (numbered
               .withColumn("window_index", F.floor((F.col("_n") - 1) / size).cast("long"))
               .groupBy(*keys, "window_index")
               .agg(F.count(F.lit(1)).alias("_k"),
                    F.min_by("seq", "_n").alias("first_seq"),
                    F.max_by("seq", "_n").alias("last_seq"),
                    F.avg("temperature").alias("avg_temperature")))
    return (grouped.where(F.col("_k") == size)
            .select(*keys, "window_index", "first_seq", "last_seq", "avg_temperature"))


def watermark_before(df: DataFrame, bound: int = 2, time_col: str = "timestamp",
                     bucketing: Bucketing | None = None,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``watermark_before``: the largest ``time_col`` over rows with a smaller seq, minus ``bound``.

    This is the event-time watermark in force when each row arrives, for a
    source that updates it after every row.  Null for the first seq.
    """
    scanned = keyed_scan(df, [], [RunningMax("_wm", F.col(time_col), exclusive=True)],
                         bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    return scanned.withColumn("watermark_before", clamped_add("_wm", -bound, LEAST)).drop("_wm")


def keyed_state_table(df: DataFrame, keys: tuple[str, ...] = ("id",), limit: int = 10,
                      bucketing: Bucketing | None = None,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Table form of the keyed-state job: count, earlier entries and the one-entry map.

    For a key's n-th row: ``count = n``; ``history`` = the entries
    ``list1`` ... ``list(n-1)`` of its earlier rows, at most ``limit`` most
    recent, oldest first; ``latest`` = ``{id: temperature}``.
    """
    numbered = number_by_key(df, keys, "_n", bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    entry = F.concat(F.lit("list"), F.col("_n").cast("string"))
    scanned = keyed_scan(numbered.withColumn("_entry", entry), list(keys),
                         [RecentList("history", F.col("_entry"), limit)],
                         bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    return scanned.select("seq", *keys, F.col("_n").cast("int").alias("count"), "history",
                          F.create_map(F.col(keys[-1]), F.col("temperature")).alias("latest"))


def running_word_count(tokens: DataFrame, bucketing: Bucketing | None = None,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Table form of the running word count: per token, its word's occurrences so far.

    ``tokens`` has ``line_id, pos, word``; order is ``(line_id, pos)``.  A
    very common word is split over line ranges like any hot key.
    """
    scanned = keyed_scan(tokens, ["word"], [RowNumber("count")], order="line_id", bucketing=bucketing,
                         rows_per_bucket=rows_per_bucket, tiebreak=("pos",))
    return scanned.select("line_id", "pos", "word", "count")
