"""Running per-reading jobs over the landed readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import running
from emberflow.operators.windows import event_window_start
from emberflow.sources.tables import complete_readings, readings

_MEASURED = ["seq", "id", "timestamp", "temperature"]


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    return complete_readings(readings(spark, folder)).select(*_MEASURED)


def hottest_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hottest reading of each sensor up to every arrival (first wins ties)."""
    return running.hottest_so_far(_measured(spark, folder))


HOTTEST_SO_FAR_TEMPLATE = """
SELECT seq, id, b.seq AS best_seq, b.ts AS best_timestamp, b.t AS best_temperature FROM (
  SELECT seq, id,
         max({'t': temperature, 'neg': -seq, 'seq': seq, 'ts': timestamp}) OVER (
           PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM @SOURCE@)
"""


def max_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's own timestamp with its sensor's highest temperature so far."""
    return running.max_so_far(_measured(spark, folder))


MAX_SO_FAR_TEMPLATE = """
SELECT seq, id, timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM @SOURCE@
"""


def reading_number_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Number each sensor's readings 1, 2, 3 in arrival order."""
    return running.number_by_key(_measured(spark, folder), ("id",), "count").select("seq", "id", "count")


READING_NUMBER_BY_SENSOR_TEMPLATE = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count
FROM @SOURCE@
"""


def recent_history_by_sensor(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Temperatures of each sensor's up to ``limit`` previous readings, oldest first."""
    return running.recent_history(_measured(spark, folder), ("id",), limit).select("seq", "id", "history")


RECENT_HISTORY_BY_SENSOR_TEMPLATE = """
SELECT seq, id,
       coalesce(list(temperature) OVER (PARTITION BY id ORDER BY seq
                                        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []) AS history
FROM @SOURCE@
"""


def global_arrival_number(spark: SparkSession, folder: str) -> DataFrame:
    """Number every landed row 1, 2, 3 in arrival order across all sensors."""
    df = readings(spark, folder).select("seq", "id")
    return running.number_by_key(df, (), "n").select("seq", "id", "n")


GLOBAL_ARRIVAL_NUMBER_TEMPLATE = """
SELECT seq, id, row_number() OVER (ORDER BY seq) AS n FROM sensor_readings
"""


def jump_alerts(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Jumps of more than ``threshold`` degrees between a sensor's consecutive readings."""
    return running.jump_alerts(_measured(spark, folder), ("id",), threshold)


JUMP_ALERTS_TEMPLATE = """
SELECT seq, id, timestamp, previous, temperature AS current FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous
  FROM @SOURCE@)
WHERE previous IS NOT NULL AND NOT isnan(previous) AND NOT isnan(temperature)
  AND abs(temperature - previous) > 10
"""


def pair_averages(spark: SparkSession, folder: str, size: int = 2) -> DataFrame:
    """Mean temperature of each sensor's consecutive pairs of readings."""
    return running.count_window_average(_measured(spark, folder), ("id",), size)


PAIR_AVERAGES_TEMPLATE = """
SELECT id, (n - 1) // 2 AS window_index, arg_min(seq, n) AS first_seq, arg_max(seq, n) AS last_seq,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temperature
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
      FROM @SOURCE@)
GROUP BY id, (n - 1) // 2 HAVING count(*) = 2
"""


def jump_alert_counts_by_sensor_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts per sensor per event-time hour: count, rises and largest jump."""
    alerts = jump_alerts(spark, folder)
    return (alerts
            .withColumn("hour_start", event_window_start("timestamp", 3600))
            .groupBy("id", "hour_start")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count(F.when(F.col("current") > F.col("previous"), 1)).alias("rises"),
                 F.max(F.abs(F.col("current") - F.col("previous"))).alias("largest_jump")))


JUMP_ALERT_COUNTS_BY_SENSOR_HOUR_TEMPLATE = f"""
SELECT id, timestamp - (timestamp % 3600 + 3600) % 3600 AS hour_start, count(*) AS alerts,
       count(*) FILTER (WHERE current > previous) AS rises, max(abs(current - previous)) AS largest_jump
FROM ({JUMP_ALERTS_TEMPLATE}) GROUP BY ALL
"""


# The statements above are templates over a source relation of complete
# readings (``seq, id, timestamp, temperature``); these read the landed table.
READINGS_SOURCE = "(SELECT * FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL) r"


def over(template: str, source: str = READINGS_SOURCE) -> str:
    """A statement template applied to ``source``."""
    return template.replace("@SOURCE@", source)


HOTTEST_SO_FAR_SQL = over(HOTTEST_SO_FAR_TEMPLATE)
MAX_SO_FAR_SQL = over(MAX_SO_FAR_TEMPLATE)
READING_NUMBER_BY_SENSOR_SQL = over(READING_NUMBER_BY_SENSOR_TEMPLATE)
RECENT_HISTORY_BY_SENSOR_SQL = over(RECENT_HISTORY_BY_SENSOR_TEMPLATE)
GLOBAL_ARRIVAL_NUMBER_SQL = over(GLOBAL_ARRIVAL_NUMBER_TEMPLATE)
JUMP_ALERTS_SQL = over(JUMP_ALERTS_TEMPLATE)
PAIR_AVERAGES_SQL = over(PAIR_AVERAGES_TEMPLATE)
JUMP_ALERT_COUNTS_BY_SENSOR_HOUR_SQL = over(JUMP_ALERT_COUNTS_BY_SENSOR_HOUR_TEMPLATE)
