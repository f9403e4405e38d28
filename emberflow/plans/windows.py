"""Window jobs over the landed readings: event-time and arrival-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import windows
from emberflow.sources.tables import complete_readings, readings


def _measured(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return complete_readings(readings(spark, folder)).select("seq", "id", "timestamp", "temperature", *extra)


def event_window_hottest(spark: SparkSession, folder: str, size: int = 10, offset: int = 0) -> DataFrame:
    """Whole hottest reading per sensor per tumbling event-time window (first wins ties)."""
    df = windows.with_event_window(_measured(spark, folder), size, offset)
    return windows.window_hottest(df, ["id", "window_start", "window_end"], ties="first")


EVENT_WINDOW_HOTTEST_SQL = """
SELECT id, window_start, window_start + 10 AS window_end, b.seq AS seq, b.ts AS timestamp, b.t AS temperature
FROM (SELECT id, (floor(timestamp / 10) * 10)::BIGINT AS window_start,
             max({'t': temperature, 'neg': -seq, 'seq': seq, 'ts': timestamp}) AS b
      FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
"""


def event_window_hottest_offset(spark: SparkSession, folder: str, size: int = 10, offset: int = 1) -> DataFrame:
    """As :func:`event_window_hottest` with window boundaries shifted by ``offset`` seconds."""
    return event_window_hottest(spark, folder, size, offset)


EVENT_WINDOW_HOTTEST_OFFSET_SQL = """
SELECT id, window_start, window_start + 10 AS window_end, b.seq AS seq, b.ts AS timestamp, b.t AS temperature
FROM (SELECT id, (floor((timestamp - 1) / 10) * 10 + 1)::BIGINT AS window_start,
             max({'t': temperature, 'neg': -seq, 'seq': seq, 'ts': timestamp}) AS b
      FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
"""


def event_window_average(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Reading count and mean temperature per sensor per event-time window."""
    df = windows.with_event_window(_measured(spark, folder), size)
    return (df.groupBy("id", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")))


EVENT_WINDOW_AVERAGE_SQL = """
SELECT id, (floor(timestamp / 10) * 10)::BIGINT AS window_start, (floor(timestamp / 10) * 10)::BIGINT + 10 AS window_end,
       count(*) AS readings,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temperature
FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event-time hour: count, lowest, highest and mean temperature."""
    df = (_measured(spark, folder)
          .withColumn("hour_start", windows.event_window_start("timestamp", 3600)))
    return windows.window_stats(df, ["id", "hour_start"])


HOURLY_SENSOR_STATS_SQL = """
SELECT id, (floor(timestamp / 3600) * 3600)::BIGINT AS hour_start, count(*) AS readings,
       CASE WHEN bool_and(isnan(temperature)) THEN 'NaN'::DOUBLE
            ELSE min(temperature) FILTER (WHERE NOT isnan(temperature)) END AS min_temperature,
       max(temperature) AS max_temperature,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temperature
FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""


def fleet_window_hottest(spark: SparkSession, folder: str, size: int = 60) -> DataFrame:
    """Hottest reading of the whole plant per one-minute event-time window."""
    df = windows.with_event_window(_measured(spark, folder), size)
    return (windows.window_hottest(df, ["window_start", "window_end"], ties="first",
                                   payload=("seq", "id", "timestamp", "temperature")))


FLEET_WINDOW_HOTTEST_SQL = """
SELECT window_start, window_start + 60 AS window_end, b.seq AS seq, b.id AS id, b.ts AS timestamp, b.t AS temperature
FROM (SELECT (floor(timestamp / 60) * 60)::BIGINT AS window_start,
             max({'t': temperature, 'neg': -seq, 'seq': seq, 'id': id, 'ts': timestamp}) AS b
      FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL)
"""


def _arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.with_processing_window(_measured(spark, folder, "arrival_time"), "5 seconds", "arrival_time")


def processing_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor per five-second arrival-time window."""
    return (_arrival_windows(spark, folder)
            .groupBy("id", "window_start", "window_end")
            .agg(F.avg("temperature").alias("avg_temperature")))


_ARRIVAL_WINDOW = """
  SELECT *, to_timestamp(floor(epoch_us(arrival_time) / 5000000) * 5) AS window_start,
            to_timestamp(floor(epoch_us(arrival_time) / 5000000) * 5 + 5) AS window_end
  FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
"""

PROCESSING_WINDOW_AVERAGE_SQL = f"""
SELECT id, window_start, window_end,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temperature
FROM ({_ARRIVAL_WINDOW}) GROUP BY ALL
"""


def processing_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of readings per sensor per five-second arrival-time window."""
    return (_arrival_windows(spark, folder)
            .groupBy("id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("readings")))


PROCESSING_WINDOW_COUNT_SQL = f"""
SELECT id, window_start, window_end, count(*) AS readings FROM ({_ARRIVAL_WINDOW}) GROUP BY ALL
"""


def processing_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temperature per arrival window, seq and timestamp from the window's first reading."""
    return windows.window_first_and_max(_arrival_windows(spark, folder), ["id", "window_start", "window_end"])


PROCESSING_WINDOW_MAX_SQL = f"""
SELECT id, window_start, window_end, arg_min(seq, seq) AS seq, arg_min(timestamp, seq) AS timestamp,
       max(temperature) AS max_temperature
FROM ({_ARRIVAL_WINDOW}) GROUP BY ALL
"""


def processing_window_hottest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hottest reading per arrival window, the last one winning a tie."""
    return windows.window_hottest(_arrival_windows(spark, folder), ["id", "window_start", "window_end"],
                                  ties="last")


PROCESSING_WINDOW_HOTTEST_SQL = f"""
SELECT id, window_start, window_end, b.seq AS seq, b.ts AS timestamp, b.t AS temperature
FROM (SELECT id, window_start, window_end, max({{'t': temperature, 's': seq, 'seq': seq, 'ts': timestamp}}) AS b
      FROM ({_ARRIVAL_WINDOW}) GROUP BY ALL)
"""
