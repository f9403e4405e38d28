"""Running state per sensor that is dropped once the sensor has been silent for too long.

A sensor's readings form lives: a life ends when the next reading comes more
than the retention after the last one.  Open lives are carried from batch to
batch; those that the stream's clock has passed leave the state and are
written to the trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.operators.scan import Previous, RunningSum, keyed_scan, plan_buckets
from emberflow.session import apply_recommended_conf, job_path
from emberflow.sources.tables import complete_readings, stream_table
from emberflow.streaming.batches import BATCH, read_output, state_before, write_batch, write_state
from emberflow.streaming.running import OutOfOrderError

LIFE = ("id string, first_seq long, last_seq long, readings long, last_temperature double, max_temperature double, "
        "began long, ended long")
HOUR = 3600 * 1_000_000


def joined(parts: DataFrame, by: str) -> DataFrame:
    """One life for all parts of a sensor that share ``by``."""
    last = F.struct("ended", "last_seq")
    return parts.groupBy("id", by).agg(
        F.min_by("first_seq", F.struct("began", "first_seq")).alias("first_seq"), F.max_by("last_seq", last).alias("last_seq"),
        F.sum("readings").alias("readings"), F.max_by("last_temperature", last).alias("last_temperature"),
        F.max("max_temperature").alias("max_temperature"), F.min("began").alias("began"), F.max("ended").alias("ended"),
    ).drop(by)


def short_parts(rows: DataFrame, retention: int) -> DataFrame:
    """Join the readings that a sensor sent within the same stretch of time, from one pass over them.

    A stretch is too short for a silence of more than ``retention``, so its
    readings are always of one life.  It lasts an hour at most, so that a busy
    sensor's readings go to many tasks.  They are sorted after the shuffle,
    whose partitions grow in number with the data, not in size.
    """
    stretch = F.col("ended") - F.pmod("ended", F.lit(min(retention, HOUR) + 1))
    return joined(rows.withColumn("_stretch", stretch).repartition("id", "_stretch"), "_stretch")


def lives(rows: DataFrame, retention: int) -> DataFrame:
    """Join parts of lives, such as readings and lives carried from earlier batches, into lives.

    Takes and returns the columns of ``LIFE``; times are in microseconds.
    """
    order = {"order": "ended", "tiebreak": ("last_seq",), "bucketing": plan_buckets(rows, "ended")}
    before = keyed_scan(rows, ["id"], [Previous("_before", F.col("ended"), "ended")], **order)
    starts = F.coalesce(F.col("began") - F.col("_before") > retention, F.lit(True)).cast("long")
    numbered = keyed_scan(before.withColumn("_starts", starts), ["id"], [RunningSum("_life", F.col("_starts"))], **order)
    return joined(numbered, "_life")


def expire_silent(readings: DataFrame, trace: str, state: str, checkpoint: str, retention: int = 3600) -> None:
    """Keep open lives in ``state`` and append each expired one to ``trace``; ``retention`` is in seconds.

    An expired life can't be joined any more, so a reading that comes in a
    later batch than one with a later arrival time fails the stream.
    """
    keep = retention * 1_000_000

    def batch(df: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("arrival_time")
        rows = df.select("id", F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"),
                         F.lit(1).cast("long").alias("readings"), F.col("temperature").alias("last_temperature"),
                         F.col("temperature").alias("max_temperature"), at.alias("began"), at.alias("ended"))
        spark = df.sparkSession
        carried = state_before(spark, f"{state}/lives", batch_id, LIFE)
        stored = state_before(spark, f"{state}/clock", batch_id, "clock long")
        before = stored.first()["clock"] if stored is not None else None
        parts = short_parts(rows, keep).persist()  # each use would read the batch again
        found = None
        try:
            span = parts.agg(F.min("began"), F.max("ended")).first()
            if before is not None and span[0] is not None and span[0] < before:
                raise OutOfOrderError(f"a reading of {span[0]} arrived after one of {before} (microseconds)")
            clock = before if span[1] is None else span[1]
            found = lives(parts if carried is None else parts.union(carried), keep).persist()
            passed = F.col("ended") + keep < F.lit(clock) if clock is not None else F.lit(False)
            write_batch(found.where(passed), trace, batch_id)
            write_state(found.where(~passed), f"{state}/lives", batch_id)
            write_state(spark.createDataFrame([(clock,)], "clock long"), f"{state}/clock", batch_id)
        finally:
            parts.unpersist()
            if found is not None:
                found.unpersist()

    (readings.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def expiry_trace(spark: SparkSession, trace: str, state: str, retention: int = 3600) -> DataFrame:
    """All lives so far, numbered per sensor; ``expired_at`` is null while a life is open."""
    end = F.timestamp_micros(F.col("ended") + retention * 1_000_000)
    found = read_output(spark, trace, LIFE).drop(BATCH).withColumn("expired_at", end)
    still_open = state_before(spark, f"{state}/lives", 1 << 62, LIFE)
    if still_open is not None:
        found = found.union(still_open.withColumn("expired_at", F.lit(None).cast("timestamp")))
    life = F.row_number().over(Window.partitionBy("id").orderBy("began", "first_seq")).cast("long")
    return found.select("id", life.alias("life"), "first_seq", "last_seq", "readings", "last_temperature",
                        "max_temperature", "expired_at")


def sensor_state_expiry(spark: SparkSession, folder: str, retention: int = 3600, run: str | None = None) -> DataFrame:
    """When the running state of each sensor began, what it held and when it expired."""
    apply_recommended_conf(spark)
    out = job_path(spark, "sensor_expiry", run)
    rows = complete_readings(stream_table(spark, folder, "sensor_readings"))
    expire_silent(rows, f"{out}/trace", f"{out}/state", f"{out}/checkpoint", retention)
    return expiry_trace(spark, f"{out}/trace", f"{out}/state", retention)


SENSOR_STATE_EXPIRY_SQL = """
WITH rows AS (SELECT *, arrival_time - lag(arrival_time) OVER w AS gap FROM sensor_readings
              WHERE timestamp IS NOT NULL AND temperature IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY arrival_time, seq)),
numbered AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                         OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS life FROM rows)
SELECT id, life, arg_min(seq, (arrival_time, seq)) AS first_seq, arg_max(seq, (arrival_time, seq)) AS last_seq,
       count(*) AS readings, arg_max(temperature, (arrival_time, seq)) AS last_temperature,
       max(temperature) AS max_temperature,
       CASE WHEN max(arrival_time) + INTERVAL 1 HOUR < (SELECT max(arrival_time) FROM rows)
            THEN max(arrival_time) + INTERVAL 1 HOUR END AS expired_at
FROM numbered GROUP BY id, life
"""
