"""The allowed-lateness window job on a stream, with per-row watermarks.

Each reading sees the watermark of everything that arrived before it (over
all sensors), exactly as in :mod:`emberflow.operators.lateness`, so results
do not depend on batch cuts.  Per micro-batch:

* the carried maximum event time plus a distributed prefix maximum inside
  the batch give every row its watermark and kind;
* open windows (hottest row so far and whether they fired) are carried in a
  versioned state table and merged with the batch's on-time and re-firing
  rows;
* windows whose end the watermark passed fire with the first arrival that
  moved it there; re-firing rows emit the window's hottest row up to them;
  late rows go to their own labelled output unchanged;
* windows are dropped once the watermark is a full lateness past their end.

At the end of a bounded input, :func:`flush_open_windows` emits the windows
that never fired (``emitted_after`` null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.order import hottest_struct
from emberflow.operators.lateness import LATE, ON_TIME, REFIRE, first_seq_reaching
from emberflow.operators.scan import RunningMax, global_min_buckets, keyed_scan, plan_buckets
from emberflow.operators.windows import LEAST, clamped_add, with_event_window
from emberflow.session import apply_recommended_conf, job_path
from emberflow.streaming.batches import read_output, state_before, write_batch, write_state

PAYLOAD = ["seq", "timestamp", "temperature"]
GROUP = ["id", "window_start", "window_end"]
OUTPUT_COLUMNS = ["kind", *GROUP, *PAYLOAD, "emitted_after"]
RESULTS = ("kind string, id string, window_start bigint, window_end bigint, seq bigint, timestamp bigint, "
           "temperature double, emitted_after bigint")
_BEST = "struct<_t: double, _tie: bigint, seq: bigint, timestamp: bigint, temperature: double>"
# ``on_best`` covers the on-time rows (the fired result), ``best`` also the re-firing ones.
WINDOW_STATE = (f"id string, window_start bigint, window_end bigint, on_best {_BEST}, best {_BEST}, "
                "fired boolean")
CLOCK_STATE = "max_ts bigint"


def _results(best: DataFrame, kind: str, emitted: str) -> DataFrame:
    return best.select(F.lit(kind).alias("kind"), *GROUP,
                       *[F.col(f"best.{p}").alias(p) for p in PAYLOAD],
                       F.col(emitted).cast("long").alias("emitted_after"))


def process_batch(df: DataFrame, batch_id: int, out: str, state: str, size: int = 10, bound: int = 2,
                  lateness: int = 60) -> None:
    """One micro-batch of the job; the batch is read once and kept for its several passes."""
    rows = df.select("seq", "id", "timestamp", "temperature").persist()
    try:
        _process(rows, batch_id, out, state, size, bound, lateness)
    finally:
        rows.unpersist()


def _process(rows: DataFrame, batch_id: int, out: str, state: str, size: int, bound: int,
             lateness: int) -> None:
    spark = rows.sparkSession
    clock = state_before(spark, f"{state}/clock", batch_id, CLOCK_STATE)
    base = clock.first()["max_ts"] if clock is not None else None
    windows = state_before(spark, f"{state}/windows", batch_id, WINDOW_STATE)
    if windows is None:
        windows = spark.createDataFrame([], WINDOW_STATE)

    stats = rows.agg(F.max("timestamp").alias("hi")).first()
    hi = stats["hi"]
    if hi is None:
        # An empty batch changes nothing; carry the state forward.
        write_state(spark.createDataFrame([(base,)], CLOCK_STATE), f"{state}/clock", batch_id)
        write_state(windows, f"{state}/windows", batch_id)
        return
    top = hi if base is None else max(hi, base)
    wm_after = max(top - bound, LEAST)

    bucketing = plan_buckets(rows, min_buckets=global_min_buckets(rows))
    scanned = keyed_scan(rows, [], [RunningMax("_prior", F.col("timestamp"), exclusive=True)],
                         bucketing=bucketing)
    prior = F.greatest(F.col("_prior"), F.lit(base).cast("long")) if base is not None else F.col("_prior")
    traced = with_event_window(scanned.withColumn("_wm", clamped_add(prior, -bound, LEAST)), size)
    wm, end = F.col("_wm"), F.col("window_end")
    kind = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
             .when(wm < clamped_add(end, lateness), F.lit(REFIRE)).otherwise(F.lit(LATE)))
    classified = traced.withColumn("kind", kind).drop("_prior", "_wm")
    best_row = hottest_struct(PAYLOAD)

    # Windows' best over the batch's on-time and re-firing rows, merged with the carry.
    kept = classified.where(F.col("kind") != LATE)
    on_time_row = F.when(F.col("kind") == ON_TIME, best_row)
    batch_best = kept.groupBy(*GROUP).agg(F.max(best_row).alias("_batch_best"),
                                          F.max(on_time_row).alias("_batch_on_best"))
    merged = (windows.join(batch_best, GROUP, "full_outer")
              .select(*GROUP, F.greatest("on_best", "_batch_on_best").alias("on_best"),
                      F.greatest("best", "_batch_best").alias("best"),
                      F.coalesce("fired", F.lit(False)).alias("fired")))

    # Re-firing rows: hottest of the window up to and including each of them.
    # The window's on-time rows of this batch all precede its re-firing rows,
    # so only the re-firing rows need the running scan.
    carry = windows.select(*GROUP, F.col("best").alias("_carry"))
    on_time_best = batch_best.select(*GROUP, "_batch_on_best")
    refires = classified.where(F.col("kind") == REFIRE)
    running = keyed_scan(refires, GROUP, [RunningMax("_run", best_row)], bucketing=bucketing)
    refired = (running.join(carry, GROUP, "left").join(on_time_best, GROUP, "left")
               .select(*GROUP, "seq", F.greatest("_carry", "_batch_on_best", "_run").alias("best")))
    refire_out = _results(refired, REFIRE, "seq")

    # Windows that fire in this batch, with the arrival that fired them.
    firing = (merged.where(~F.col("fired") & F.col("on_best").isNotNull()
                           & (F.col("window_end") <= F.lit(wm_after)))
              .select(*GROUP, F.col("on_best").alias("best")))
    thresholds = firing.select(F.try_add("window_end", F.lit(bound)).alias("threshold"))
    first = first_seq_reaching(rows, thresholds)
    fired_out = _results(firing.join(first, F.try_add(firing["window_end"], F.lit(bound)) == first["threshold"], "left"),
                         ON_TIME, "first_seq")

    late_out = (classified.where(F.col("kind") == LATE)
                .select("kind", *GROUP, *PAYLOAD, F.col("seq").alias("emitted_after")))
    results = fired_out.select(*OUTPUT_COLUMNS).unionByName(refire_out.select(*OUTPUT_COLUMNS))
    labelled = (results.withColumn("output", F.lit("results"))
                .unionByName(late_out.select(*OUTPUT_COLUMNS).withColumn("output", F.lit("late"))))
    write_batch(labelled, out, batch_id, partition_by=("output",))

    remaining = (merged.withColumn("fired", F.col("fired") | (F.col("window_end") <= F.lit(wm_after)))
                 .where(clamped_add("window_end", lateness) > F.lit(wm_after)))
    write_state(remaining, f"{state}/windows", batch_id)
    write_state(spark.createDataFrame([(top,)], CLOCK_STATE), f"{state}/clock", batch_id)


def run_lateness(readings: DataFrame, out: str, state: str, checkpoint: str, size: int = 10, bound: int = 2,
                 lateness: int = 60) -> None:
    """Run the window job over a stream of readings (``seq`` rising across batches)."""
    query = (readings.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out, state, size, bound, lateness))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def flush_open_windows(spark: SparkSession, state: str) -> DataFrame:
    """End of input: windows that never fired, as on-time results with ``emitted_after`` null."""
    last = state_before(spark, f"{state}/windows", 1 << 62, WINDOW_STATE)
    if last is None:
        return spark.createDataFrame([], RESULTS)
    open_windows = last.where(~F.col("fired") & F.col("on_best").isNotNull()).drop("best").withColumnRenamed(
        "on_best", "best")
    return _results(open_windows, ON_TIME, "window_end").withColumn(
        "emitted_after", F.lit(None).cast("long")).select(*OUTPUT_COLUMNS)


def event_window_lateness_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Hottest reading per sensor per 10 s event window with 1 min lateness and a late output."""
    from emberflow.streaming.jobs import line_readings, lines_stream
    apply_recommended_conf(spark)
    path = job_path(spark, "event_window_lateness", run)
    run_lateness(line_readings(lines_stream(spark, folder)), f"{path}/out", f"{path}/state", f"{path}/checkpoint")
    emitted = read_output(spark, f"{path}/out", RESULTS).select(*OUTPUT_COLUMNS)
    return emitted.unionByName(flush_open_windows(spark, f"{path}/state"))
