"""Event-time windows with a bounded-disorder watermark and allowed lateness.

The watermark in force when a row arrives is the largest event time seen
before it (over all keys) minus the disorder bound.  With window end ``E``
and watermark ``W`` a row is:

* ``on_time`` when there is no watermark yet or ``W < E``: it joins its
  window, which fires once when the watermark passes ``E``;
* ``refire`` when ``E <= W < E + lateness``: it joins the fired window and
  the window's result is emitted again at once;
* ``late`` when ``W >= E + lateness``: the window is gone and the row goes
  to the side output unchanged.

On a table the watermark is the deterministic one of a source that updates
it after every row, computed by a distributed prefix maximum over ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.functions.order import hottest_struct
from emberflow.operators.running import watermark_before
from emberflow.operators.scan import (
    DEFAULT_ROWS_PER_BUCKET, Bucketing, RunningMax, RunningMin, global_min_buckets, keyed_scan, plan_buckets)
from emberflow.operators.windows import clamped_add, with_event_window
from emberflow.session import materialize

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def classify(df: DataFrame, size: int = 10, bound: int = 2, lateness: int = 60,
             offset: int = 0, bucketing: Bucketing | None = None,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``watermark_before``, ``window_start``, ``window_end`` and ``kind`` to every row."""
    traced = watermark_before(df, bound, bucketing=bucketing, rows_per_bucket=rows_per_bucket)
    windowed = with_event_window(traced, size, offset)
    wm, end = F.col("watermark_before"), F.col("window_end")
    kind = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
             .when(wm < clamped_add(end, lateness), F.lit(REFIRE))
             .otherwise(F.lit(LATE)))
    return windowed.withColumn("kind", kind)


def first_seq_reaching(df: DataFrame, thresholds: DataFrame,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each ``threshold`` the smallest seq of a row with ``timestamp >= threshold``.

    Equivalently, the first arrival after which the running maximum of event
    time reaches the threshold.  Computed as a suffix minimum over event time:
    per-second minima and the thresholds are merged into one ordered scan
    (descending time, rows before thresholds on ties), so neither side is
    expanded or collected.  Returns ``threshold, first_seq`` (null if never).
    """
    backwards = df.select(F.bitwise_not("timestamp").alias("_o"))
    bucketing = plan_buckets(backwards, "_o", rows_per_bucket, global_min_buckets(df))
    points = (df.groupBy("timestamp").agg(F.min("seq").alias("_min_seq"))
                .select(F.bitwise_not("timestamp").alias("_o"), F.lit(0).alias("_ask"), "_min_seq",
                        F.lit(None).cast("long").alias("threshold")))
    asks = (thresholds.select("threshold").where(F.col("threshold").isNotNull()).distinct()
            .select(F.bitwise_not("threshold").alias("_o"), F.lit(1).alias("_ask"),
                    F.lit(None).cast("long").alias("_min_seq"), "threshold"))
    merged = points.unionByName(asks)
    scanned = keyed_scan(merged, [], [RunningMin("first_seq", F.col("_min_seq"))], order="_o",
                         bucketing=bucketing, tiebreak=("_ask",))
    return scanned.where(F.col("threshold").isNotNull()).select("threshold", "first_seq")


def window_results(df: DataFrame, size: int = 10, bound: int = 2, lateness: int = 60,
                   offset: int = 0, keys: tuple[str, ...] = ("id",),
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The complete allowed-lateness job: on-time results, re-fired results and late rows.

    Output columns: ``kind, <keys>, window_start, window_end, seq, timestamp,
    temperature, emitted_after``.  ``emitted_after`` is the seq after which
    the row was emitted: for an on-time result the first arrival that moved
    the watermark past the window's end (null if none did, i.e. it fires at
    the end of input), otherwise the row's own seq.
    """
    bucketing = plan_buckets(df, "seq", rows_per_bucket, global_min_buckets(df))
    # Three outputs and the firing thresholds all read the classified rows;
    # cut the lineage once (a table in the shared checkpoint folder) instead
    # of recomputing the watermark scan for each of them.
    rows = materialize(classify(df, size, bound, lateness, offset, bucketing), "classified_readings")
    group = [*keys, "window_start", "window_end"]
    payload = ["seq", "timestamp", "temperature"]
    on_time = rows.where(F.col("kind") == ON_TIME)
    fired = (on_time.groupBy(*group)
             .agg(F.max(hottest_struct(payload)).alias("_b"))
             .withColumn("threshold", F.try_add("window_end", F.lit(bound))))
    emitted = first_seq_reaching(df, fired.select("threshold"), rows_per_bucket)
    on_time_out = (fired.join(emitted, "threshold", "left")
                   .select(F.lit(ON_TIME).alias("kind"), *group,
                           *[F.col(f"_b.{p}").alias(p) for p in payload],
                           F.col("first_seq").alias("emitted_after")))

    # Every on-time row of a window arrives before the window fires, so a
    # re-firing row's result is the better of the window's on-time best and
    # the running best of its re-firing rows: the scan needs only those rows.
    refires = rows.where(F.col("kind") == REFIRE)
    running_best = keyed_scan(refires, group, [RunningMax("_r", hottest_struct(payload))],
                              bucketing=bucketing)
    on_time_best = fired.select(*group, F.col("_b").alias("_on"))
    refire_out = (running_best.join(on_time_best, group, "left")
                  .withColumn("_b", F.greatest("_on", "_r"))
                  .select(F.lit(REFIRE).alias("kind"), *group,
                          *[F.col(f"_b.{p}").alias(p) for p in payload],
                          F.col("seq").alias("emitted_after")))

    late_out = (rows.where(F.col("kind") == LATE)
                .select(F.lit(LATE).alias("kind"), *group, *payload,
                        F.col("seq").alias("emitted_after")))
    return on_time_out.unionByName(refire_out).unionByName(late_out)
