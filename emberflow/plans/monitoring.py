"""Reports for those who run the plant's devices and tune the window job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.order import hottest_struct
from emberflow.operators.running import number_by_key, watermark_before
from emberflow.operators.scan import Previous, keyed_scan
from emberflow.operators.windows import LEAST, clamped_add, with_event_window
from emberflow.plans.lateness import COMPLETE_READINGS
from emberflow.session import materialize
from emberflow.sources.tables import complete_readings, readings

SECOND = 1_000_000


def silences(rows: DataFrame, period: int = 3600) -> DataFrame:
    """Times longer than ``period`` seconds in which nothing came from a sensor, beside its usual interval.

    Takes ``id, arrival_time``.  The last silence of a sensor may still go on
    at the end of the table; ``silent_until`` is null then.  The usual
    interval is the exact median, found by numbering the intervals of each
    sensor by length, so that a busy sensor is spread over many tasks.
    """
    arrivals = rows.select("id", F.unix_micros("arrival_time").alias("at")).distinct()
    gaps = materialize(keyed_scan(arrivals, ["id"], [Previous("before", F.col("at"), "at")], order="at")
                       .withColumn("gap", F.col("at") - F.col("before")), "arrival_gaps")
    between = gaps.where(F.col("gap").isNotNull())
    numbered = number_by_key(between.select("id", "gap"), ("id",), "place", order="gap")
    middle = F.col("place").between(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    usual = (numbered.join(between.groupBy("id").agg(F.count("*").alias("n")), "id").where(middle)
             .groupBy("id").agg((F.avg("gap") / SECOND).alias("usual_seconds")))
    end = gaps.agg(F.max("at")).first()[0]
    last = gaps.groupBy("id").agg(F.max("at").alias("before")).select(
        "id", "before", F.lit(None).cast("long").alias("at"), (F.lit(end) - F.col("before")).alias("gap"))
    return (between.select("id", "before", "at", "gap").union(last).where(F.col("gap") > period * SECOND)
            .join(usual, "id", "left")
            .select("id", F.timestamp_micros("before").alias("silent_from"), F.timestamp_micros("at").alias("silent_until"),
                    (F.col("gap") / SECOND).alias("silent_seconds"), "usual_seconds"))


def sensor_gap_report(spark: SparkSession, folder: str, period: int = 3600) -> DataFrame:
    """Each sensor's silences of more than an hour, to tell broken devices from quiet ones."""
    return silences(readings(spark, folder), period)


SENSOR_GAP_REPORT_SQL = """
WITH arrivals AS (SELECT DISTINCT id, arrival_time FROM sensor_readings),
gaps AS (SELECT id, lag(arrival_time) OVER (PARTITION BY id ORDER BY arrival_time) AS silent_from, arrival_time AS silent_until
         FROM arrivals),
usual AS (SELECT id, median(epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS usual_seconds FROM gaps GROUP BY id),
ends AS (SELECT max(arrival_time) AS last FROM arrivals),
every AS (SELECT *, silent_until AS until FROM gaps WHERE silent_from IS NOT NULL
          UNION ALL SELECT id, max(arrival_time), NULL, (SELECT last FROM ends) FROM arrivals GROUP BY id)
SELECT id, silent_from, silent_until, (epoch_us(until) - epoch_us(silent_from)) / 1e6 AS silent_seconds, usual_seconds
FROM every JOIN usual USING (id) WHERE epoch_us(until) - epoch_us(silent_from) > 3600000000
"""


def compare_settings(rows: DataFrame, bounds: tuple[int, ...], latenesses: tuple[int, ...], size: int = 10) -> DataFrame:
    """What each out-of-order bound and allowed lateness costs, from one scan and one grouping of the readings.

    The watermark never falls, so a window is missing if even the reading with
    the lowest watermark is late, and wrong if only its hottest reading is.
    Windows therefore keep these two watermarks, not a hottest reading for
    each setting.
    """
    end = F.col("window_end")
    settings = [(bound, lateness) for bound in bounds for lateness in latenesses]
    delays = list(dict.fromkeys([*settings, *((bound, 0) for bound in bounds)]))

    def reached(watermark: str, bound: int, lateness: int) -> Column:
        """Whether the watermark has come to the window's end, and past it by the lateness."""
        bounded = clamped_add(watermark, -bound, LEAST)
        return (bounded >= end) & (bounded >= clamped_add(end, lateness))

    # Before the first reading there is no watermark, so no window has ended.
    traced = with_event_window(watermark_before(rows, 0), size).withColumn(
        "watermark", F.coalesce("watermark_before", F.lit(LEAST)))
    windows = traced.groupBy("id", "window_start", "window_end").agg(
        F.count("*").alias("readings"), F.min("watermark").alias("lowest"), F.max(hottest_struct(["watermark"])).alias("best"),
        *[F.count_if(reached("watermark", *delay)).alias(f"reached_{at}") for at, delay in enumerate(delays)])
    totals = windows.agg(F.sum("readings").alias("readings"), *[total for at, delay in enumerate(delays) for total in (
        F.sum(f"reached_{at}").alias(f"reached_{at}"),
        F.count_if(reached("lowest", *delay)).alias(f"missing_{at}"),
        F.count_if(reached("best.watermark", *delay) & ~reached("lowest", *delay)).alias(f"wrong_{at}"))]).fillna(0)

    def costs(bound: int, lateness: int) -> Column:
        at, passed = delays.index((bound, lateness)), F.col(f"reached_{delays.index((bound, 0))}")
        late = F.col(f"reached_{at}")
        return F.struct(
            F.lit(bound).cast("long").alias("bound"), F.lit(lateness).cast("long").alias("lateness"),
            (F.col("readings") - passed).alias("on_time"), (passed - late).alias("refire"), late.alias("late"),
            F.col(f"missing_{at}").alias("missing_windows"), F.col(f"wrong_{at}").alias("wrong_windows"))

    return totals.select(F.inline(F.array(*[costs(*setting) for setting in settings])))


def lateness_settings_report(spark: SparkSession, folder: str, bounds: tuple[int, ...] = (0, 2, 10, 60),
                             latenesses: tuple[int, ...] = (0, 60, 600, 3600)) -> DataFrame:
    """Late readings and wrong windows for each choice of out-of-order bound and allowed lateness."""
    return compare_settings(complete_readings(readings(spark, folder)).select("seq", "id", "timestamp", "temperature"),
                            bounds, latenesses)


LATENESS_SETTINGS_SQL = f"""
WITH rows AS (SELECT *, (floor(timestamp / 10) * 10)::BIGINT AS window_start,
                     max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
              FROM ({COMPLETE_READINGS})),
kinds AS (SELECT *, CASE WHEN prior IS NULL OR prior - bound < window_start + 10 THEN 'on_time'
                         WHEN prior - bound < window_start + 10 + lateness THEN 'refire' ELSE 'late' END AS kind
          FROM rows, (SELECT unnest([0, 2, 10, 60])::BIGINT AS bound), (SELECT unnest([0, 60, 600, 3600])::BIGINT AS lateness)),
windows AS (SELECT bound, lateness, id, window_start, count(*) FILTER (kind = 'on_time') AS on_time,
                   count(*) FILTER (kind = 'refire') AS refire, count(*) FILTER (kind = 'late') AS late,
                   min_by(seq, (CASE WHEN isnan(temperature) THEN 0 ELSE 1 END, -temperature, seq)) AS best,
                   min_by(seq, (CASE WHEN isnan(temperature) THEN 0 ELSE 1 END, -temperature, seq))
                     FILTER (kind <> 'late') AS kept
            FROM kinds GROUP BY ALL)
SELECT bound, lateness, sum(on_time)::BIGINT AS on_time, sum(refire)::BIGINT AS refire, sum(late)::BIGINT AS late,
       count(*) FILTER (kept IS NULL) AS missing_windows, count(*) FILTER (kept <> best) AS wrong_windows
FROM windows GROUP BY ALL
"""
