"""Jobs that repair, complete and archive what earlier jobs have written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.order import hottest_struct
from emberflow.operators import lateness
from emberflow.operators.windows import event_window_start
from emberflow.plans.ingest import PARSED_LINES_SQL
from emberflow.plans.lateness import LATENESS_CLASSIFICATION_SQL
from emberflow.session import materialize, work_path
from emberflow.sinks.labelled import write_labelled
from emberflow.sources.lines import with_parse
from emberflow.sources.tables import complete_readings, read_table, readings
from emberflow.streaming.batches import exists

READING = ["id", "timestamp", "temperature"]


def repaired_value(value: Column) -> Column:
    """A reading line with commas for semicolons and without blanks around its fields."""
    return F.array_join(F.transform(F.split(F.translate(value, ";", ","), ",", -1), lambda f: F.btrim(f, F.lit(" \t"))), ",")


def repair_quarantine(lines: DataFrame, out: str) -> DataFrame:
    """Load reading lines again, repairing those whose only fault is the separator or white space.

    Writes all lines to ``out``, each once, as ``readings`` or ``quarantine``;
    a rerun replaces both.  Returns one row per line that the first parse
    rejects, with its reason and the reading if it could be repaired.
    """
    parsed = with_parse(lines)
    bad = F.col("reason").isNotNull()
    rejected = with_parse(parsed.where(bad).withColumnRenamed("reason", "first_reason")
                          .withColumn("repaired_value", repaired_value(F.col("value"))), "repaired_value")
    columns = ["line_id", "file_name", "value", "first_reason", *READING]
    rows = (parsed.where(~bad).withColumn("first_reason", F.lit(None).cast("string")).select(*columns, F.lit("readings").alias("output"))
            .union(rejected.select(*columns, F.when(F.col("reason").isNull(), "readings").otherwise("quarantine"))))
    written = write_labelled(rows, out, "output")
    return written.where(F.col("first_reason").isNotNull()).select(
        "line_id", F.col("first_reason").alias("reason"), (F.col("output") == "readings").alias("repaired"), *READING)


def quarantine_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarantined reading lines could be repaired, with their readings."""
    return repair_quarantine(read_table(spark, folder, "sensor_lines"), work_path(spark, "quarantine_repair", unique=True))


QUARANTINE_REPAIR_SQL = f"""
WITH bad AS (SELECT line_id, file_name, value, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL),
fixed AS (SELECT line_id, file_name,
                 array_to_string(list_transform(string_split(replace(value, ';', ','), ','), lambda x: trim(x, ' ' || chr(9))), ',') AS value
          FROM bad),
again AS ({PARSED_LINES_SQL.replace("FROM sensor_lines", "FROM fixed")})
SELECT line_id, bad.reason, again.reason IS NULL AS repaired, id, timestamp, temperature FROM bad JOIN again USING (line_id)
"""

HOUR = 3600


def archive_readings(rows: DataFrame, path: str) -> DataFrame:
    """Add readings to an archive partitioned by hour of event time; return its manifest.

    Only readings whose seq the archive lacks are appended, so hours without
    new readings keep their files and archiving the same rows again adds none.
    """
    spark = rows.sparkSession
    hour = event_window_start("timestamp", HOUR)
    new = rows.dropDuplicates(["seq"]).withColumn("event_hour", hour)
    schema = new.schema
    if exists(spark, path):
        new = new.join(spark.read.schema(schema).parquet(path).select("seq"), "seq", "left_anti").select(schema.names)
    new.write.mode("append").partitionBy("event_hour").parquet(path)
    return (spark.read.schema(schema).parquet(path).groupBy("event_hour")
            .agg(F.count("*").alias("readings"), F.count_distinct("id").alias("sensors"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def readings_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the landed readings by hour of event time and list what each hour holds."""
    return archive_readings(readings(spark, folder), work_path(spark, "readings_archive", unique=True))


READINGS_ARCHIVE_SQL = """
SELECT (floor(timestamp / 3600) * 3600)::BIGINT AS event_hour, count(*) AS readings, count(DISTINCT id) AS sensors,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT ON (seq) * FROM sensor_readings) GROUP BY ALL
"""

WINDOW = ["id", "window_start", "window_end"]
PAYLOAD = ["seq", "timestamp", "temperature"]


def replay_late_day(late: DataFrame, path: str) -> None:
    """Store what the late rows of one or more days of arrival add to each window.

    Each day is a partition of its own, which a replay of that day replaces.
    """
    sums = (late.withColumn("day", F.date_format("arrival_time", "yyyy-MM-dd")).groupBy(*WINDOW, "day")
            .agg(F.max(hottest_struct(PAYLOAD)).alias("late_best"), F.count("*").alias("late_rows")))
    write_labelled(sums, path, "day", replace="labels")


def completed_windows(windows: DataFrame, days: DataFrame) -> DataFrame:
    """The window table with all replayed days applied, and what they changed."""
    late = days.groupBy(*WINDOW).agg(F.max("late_best").alias("late_best"), F.sum("late_rows").alias("late_rows"))
    both = windows.join(late, WINDOW, "full_outer").withColumn("top", F.greatest("best", "late_best"))
    outcome = (F.when(F.col("best").isNull(), "added").when(F.col("best.seq") != F.col("top.seq"), "corrected")
               .otherwise("unchanged"))
    return both.select(*WINDOW, *[F.col(f"top.{c}").alias(c) for c in PAYLOAD],
                       F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), outcome.alias("outcome"))


def late_readings_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the stored ten-second windows with the readings that came too late for them."""
    rows = materialize(lateness.classify(complete_readings(readings(spark, folder))), "classified_readings")
    is_late = F.col("kind") == lateness.LATE
    windows = rows.where(~is_late).groupBy(*WINDOW).agg(F.max(hottest_struct(PAYLOAD)).alias("best"))
    late, path = rows.where(is_late), work_path(spark, "late_replay", unique=True)
    replay_late_day(late, path)
    schema = f"id string, window_start long, window_end long, late_best {dict(windows.dtypes)['best']}, late_rows long, day string"
    return completed_windows(windows, spark.read.schema(schema).parquet(path))


LATE_READINGS_REPLAY_SQL = f"""
WITH kinds AS (SELECT DISTINCT seq, kind FROM ({LATENESS_CLASSIFICATION_SQL})),
rows AS (SELECT r.*, (floor(timestamp / 10) * 10)::BIGINT AS window_start, kind
         FROM sensor_readings r JOIN kinds USING (seq)
         WHERE timestamp IS NOT NULL AND temperature IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY temperature DESC, seq) AS place,
                  min_by(seq, (CASE WHEN isnan(temperature) THEN 0 ELSE 1 END, -temperature, seq))
                    FILTER (kind <> 'late') OVER (PARTITION BY id, window_start) AS earlier,
                  count(*) FILTER (kind = 'late') OVER (PARTITION BY id, window_start) AS late_rows FROM rows)
SELECT id, window_start, window_start + 10 AS window_end, seq, timestamp, temperature, late_rows,
       CASE WHEN earlier IS NULL THEN 'added' WHEN earlier <> seq THEN 'corrected' ELSE 'unchanged' END AS outcome
FROM ranked WHERE place = 1
"""
