"""Watermark and allowed-lateness jobs over the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import lateness
from emberflow.operators.running import watermark_before
from emberflow.operators.windows import clamped_difference
from emberflow.session import work_path
from emberflow.sinks.labelled import write_labelled
from emberflow.sources.tables import complete_readings, readings


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return complete_readings(readings(spark, folder))


def watermark_trace(spark: SparkSession, folder: str, bound: int = 2) -> DataFrame:
    """The event-time watermark in force when each reading arrived."""
    df = _complete(spark, folder).select("seq", "id", "timestamp")
    return watermark_before(df, bound).select("seq", "id", "timestamp", "watermark_before")


# Statements are written over @COMPLETE@, a query of complete readings.
_COMPLETE = "@COMPLETE@"
COMPLETE_READINGS = "SELECT * FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL"

WATERMARK_TRACE_TEMPLATE = f"""
SELECT seq, id, timestamp,
       max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS watermark_before
FROM ({_COMPLETE})
"""

_CLASSIFIED = f"""
SELECT *, CASE WHEN watermark_before IS NULL OR watermark_before < window_start + 10 THEN 'on_time'
               WHEN watermark_before < window_start + 70 THEN 'refire' ELSE 'late' END AS kind
FROM (SELECT *, (floor(timestamp / 10) * 10)::BIGINT AS window_start,
             max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2
               AS watermark_before
      FROM ({_COMPLETE}))
"""


def lateness_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as on time, re-firing or late for 10 s windows with 1 min of lateness."""
    df = _complete(spark, folder).select("seq", "id", "timestamp", "temperature")
    return lateness.classify(df).select("seq", "id", "timestamp", "window_start", "kind")


LATENESS_CLASSIFICATION_TEMPLATE = f"SELECT seq, id, timestamp, window_start, kind FROM ({_CLASSIFIED})"


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The side output: readings whose window's allowed lateness had expired, unchanged.

    Written to its own output table, which is returned.
    """
    df = _complete(spark, folder)
    late = (lateness.classify(df).where(F.col("kind") == lateness.LATE)
            .select("seq", "id", "timestamp", "temperature", "arrival_time"))
    out = work_path(spark, "late_readings", unique=True)
    late.write.parquet(out)
    return spark.read.parquet(out)


LATE_READINGS_TEMPLATE = f"""
SELECT seq, id, timestamp, temperature, arrival_time FROM ({_CLASSIFIED}) WHERE kind = 'late'
"""


def late_readings_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how many readings were on time, re-fired a window or came too late."""
    df = _complete(spark, folder).select("seq", "id", "timestamp", "temperature")
    c = lateness.classify(df)
    return c.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("kind") == lateness.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("kind") == lateness.REFIRE, 1)).alias("refire"),
        F.count(F.when(F.col("kind") == lateness.LATE, 1)).alias("late"),
        F.max(clamped_difference("watermark_before", "timestamp")).alias("max_behind"))


LATE_READINGS_BY_SENSOR_TEMPLATE = f"""
SELECT id, count(*) AS readings, count(*) FILTER (WHERE kind = 'on_time') AS on_time,
       count(*) FILTER (WHERE kind = 'refire') AS refire, count(*) FILTER (WHERE kind = 'late') AS late,
       max(watermark_before - timestamp) AS max_behind
FROM ({_CLASSIFIED}) GROUP BY id
"""


def event_window_results(spark: SparkSession, folder: str) -> DataFrame:
    """On-time results, re-fired results and late rows of the allowed-lateness window job.

    Window results and late rows are written as separately labelled outputs
    (``output=results`` and ``output=late``); all rows are returned.
    """
    df = _complete(spark, folder).select("seq", "id", "timestamp", "temperature")
    rows = lateness.window_results(df)
    label = F.when(F.col("kind") == lateness.LATE, F.lit("late")).otherwise(F.lit("results"))
    out = work_path(spark, "event_window_results", unique=True)
    written = write_labelled(rows.withColumn("output", label), out, "output")
    return written.select("kind", "id", "window_start", "window_end", "seq", "timestamp",
                                          "temperature", "emitted_after")


EVENT_WINDOW_RESULTS_TEMPLATE = f"""
WITH c AS ({_CLASSIFIED}),
fired AS (
  SELECT id, window_start, max({{'t': temperature, 'neg': -seq, 'seq': seq, 'ts': timestamp}}) AS b
  FROM c WHERE kind = 'on_time' GROUP BY ALL),
refired AS (
  SELECT *, max({{'t': temperature, 'neg': -seq, 'seq': seq, 'ts': timestamp}}) OVER (
    PARTITION BY id, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM c WHERE kind IN ('on_time', 'refire'))
SELECT 'on_time' AS kind, id, window_start, window_start + 10 AS window_end, b.seq AS seq, b.ts AS timestamp,
       b.t AS temperature,
       (SELECT min(seq) FROM ({_COMPLETE}) r WHERE r.timestamp >= fired.window_start + 12) AS emitted_after
FROM fired
UNION ALL
SELECT 'refire', id, window_start, window_start + 10, b.seq, b.ts, b.t, seq FROM refired WHERE kind = 'refire'
UNION ALL
SELECT 'late', id, window_start, window_start + 10, seq, timestamp, temperature, seq FROM c WHERE kind = 'late'
"""


def over(template: str, complete: str = COMPLETE_READINGS) -> str:
    """A statement template applied to a query of complete readings."""
    return template.replace("@COMPLETE@", complete)


WATERMARK_TRACE_SQL = over(WATERMARK_TRACE_TEMPLATE)
LATENESS_CLASSIFICATION_SQL = over(LATENESS_CLASSIFICATION_TEMPLATE)
LATE_READINGS_SQL = over(LATE_READINGS_TEMPLATE)
LATE_READINGS_BY_SENSOR_SQL = over(LATE_READINGS_BY_SENSOR_TEMPLATE)
EVENT_WINDOW_RESULTS_SQL = over(EVENT_WINDOW_RESULTS_TEMPLATE)
