"""Alerts on live readings outside their sensor's usual range.

Freezers, halls and ovens need limits of their own, so each sensor's range is
learned from the quartiles of its landed readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.plans.ingest import SENSOR_FILE_LOAD_SQL
from emberflow.session import apply_recommended_conf, job_path, materialize
from emberflow.sources.tables import readings, stream_table
from emberflow.streaming.batches import BATCH, read_output, write_batch
from emberflow.streaming.jobs import line_readings

MARGIN = 1e-6  # differences by rounding give no alert
UNUSUAL = "seq long, id string, timestamp long, temperature double, q1 double, q3 double, learned_from long"


def usual_ranges(rows: DataFrame) -> DataFrame:
    """Exact quartiles ``q1, q3`` of each sensor's temperatures; ``learned_from`` is how many there are.

    Equal temperatures of a sensor are counted before they are put in order,
    so its share of the readings doesn't matter.
    """
    finite = ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
    counts = rows.where(finite).dropDuplicates(["seq"]).groupBy("id", "temperature").agg(F.count("*").alias("n"))
    own = Window.partitionBy("id")
    upto = counts.select("id", "temperature", F.sum("n").over(own).alias("total"), F.sum("n").over(
        own.orderBy("temperature").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    return upto.groupBy("id").agg(
        F.min(F.when(4 * F.col("upto") >= F.col("total"), F.col("temperature"))).alias("q1"),
        F.min(F.when(4 * F.col("upto") >= 3 * F.col("total"), F.col("temperature"))).alias("q3"),
        F.max("total").alias("learned_from"))


def unusual_readings(live: DataFrame, ranges: DataFrame, spread: float = 3.0) -> DataFrame:
    """Readings further outside the quartiles than ``spread`` times their distance; none for NaN or unknown sensors."""
    now, slack = F.col("temperature"), spread * (F.col("q3") - F.col("q1")) + MARGIN
    outside = ~F.isnan(now) & ((now < F.col("q1") - slack) | (now > F.col("q3") + slack))
    return live.join(ranges, "id").where(outside).select(*[c.split()[0] for c in UNUSUAL.split(", ")])


def alert_on_unusual(live: DataFrame, ranges: DataFrame, out: str, checkpoint: str, spread: float = 3.0) -> None:
    """Write the unusual readings of every batch; a later call resumes."""
    (live.writeStream.foreachBatch(lambda df, batch_id: write_batch(unusual_readings(df, ranges, spread), out, batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def unusual_reading_alert_job(spark: SparkSession, folder: str, spread: float = 3.0, run: str | None = None) -> DataFrame:
    """Live readings outside the range that their sensor's landed readings have."""
    apply_recommended_conf(spark)
    path = job_path(spark, "unusual_readings", run)
    ranges = materialize(usual_ranges(readings(spark, folder)), "usual_ranges")
    alert_on_unusual(line_readings(stream_table(spark, folder, "sensor_lines")), ranges, f"{path}/alerts",
                     f"{path}/checkpoint", spread)
    return read_output(spark, f"{path}/alerts", UNUSUAL).drop(BATCH)


UNUSUAL_READING_ALERT_SQL = f"""
WITH finite AS (SELECT DISTINCT seq, id, temperature FROM sensor_readings WHERE isfinite(temperature)),
counts AS (SELECT id, temperature, sum(count(*)) OVER (PARTITION BY id ORDER BY temperature) AS upto,
                  sum(count(*)) OVER (PARTITION BY id) AS total FROM finite GROUP BY id, temperature),
ranges AS (SELECT id, min(temperature) FILTER (4 * upto >= total) AS q1, min(temperature) FILTER (4 * upto >= 3 * total) AS q3,
                  max(total)::BIGINT AS learned_from FROM counts GROUP BY id)
SELECT seq, id, timestamp, temperature, q1, q3, learned_from FROM ({SENSOR_FILE_LOAD_SQL}) JOIN ranges USING (id)
WHERE NOT isnan(temperature) AND (temperature < q1 - 3 * (q3 - q1) - 0.000001 OR temperature > q3 + 3 * (q3 - q1) + 0.000001)
"""
