"""Ingest, profiling and routing jobs over the reading lines and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.text import java_split, utf16_length
from emberflow.operators.windows import clamped_difference
from emberflow.session import work_path
from emberflow.sinks.labelled import read_label, write_labelled
from emberflow.sources.feeds import feed_name, merged_feeds
from emberflow.sources.lines import parse_lines, valid_readings, with_parse
from emberflow.sources.tables import read_table, readings


def load_sensor_files(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Parse ``lines`` once and write ``readings`` and ``quarantine`` under ``out``.

    Both outputs come from one scan (a labelled write); a rerun replaces them.
    """
    parsed = with_parse(lines)
    status = F.when(F.col("reason").isNull(), F.lit("readings")).otherwise(F.lit("quarantine"))
    valid = F.col("reason").isNull()
    rows = parsed.select(
        F.col("line_id"),
        F.when(~valid, F.col("file_name")).alias("file_name"),
        F.when(~valid, F.col("value")).alias("value"),
        "reason", "id", "timestamp", "temperature", status.alias("output"))
    write_labelled(rows, out, "output")


def sensor_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the gateway reading files into typed readings; bad lines go to a quarantine."""
    out = work_path(spark, "sensor_file_load", unique=True)
    load_sensor_files(spark, read_table(spark, folder, "sensor_lines"), out)
    return (read_label(spark, out, "readings", "output",
                       "line_id long, id string, timestamp long, temperature double")
            .select(F.col("line_id").alias("seq"), "id", "timestamp", "temperature"))


_VALID_LINES = """
  SELECT line_id, file_name, value, f, CASE
    WHEN len(f) < 3 THEN 'fields'
    WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL THEN 'timestamp'
    WHEN NOT regexp_full_match(f[3], '\\s*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*')
      THEN 'temperature' END AS reason
  FROM (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM sensor_lines)
"""

PARSED_LINES_SQL = f"""
SELECT line_id AS seq, CASE WHEN reason IS NULL THEN f[1] END AS id,
       CASE WHEN reason IS NULL THEN TRY_CAST(f[2] AS BIGINT) END AS timestamp,
       CASE WHEN reason IS NOT NULL THEN NULL WHEN trim(f[3]) ILIKE '%nan' THEN 'NaN'::DOUBLE
            ELSE TRY_CAST(trim(f[3]) AS DOUBLE) END AS temperature,
       line_id, file_name, value, reason
FROM ({_VALID_LINES})
"""

SENSOR_FILE_LOAD_SQL = f"SELECT seq, id, timestamp, temperature FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"


def ingest_rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines per landing file and reason."""
    _, rejected = parse_lines(read_table(spark, folder, "sensor_lines"))
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


INGEST_REJECTS_SUMMARY_SQL = f"""
SELECT file_name, reason, count(*) AS lines FROM ({_VALID_LINES}) WHERE reason IS NOT NULL GROUP BY ALL
"""


def readings_dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings with whole-row redeliveries (equal seq) dropped."""
    return readings(spark, folder).dropDuplicates(["seq"])


READINGS_DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM sensor_readings"


def readings_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor id: rows, missing and NaN values, redeliveries, first and last arrival."""
    r = readings(spark, folder)
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_timestamp"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("null_temperature"),
        F.count(F.when(F.isnan("temperature"), 1)).alias("nan_temperature"),
        (F.count(F.lit(1)) - F.count_distinct("seq")).alias("redelivered"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"))


READINGS_VALIDATION_REPORT_SQL = """
SELECT id, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE isnan(temperature)) AS nan_temperature,
       count(*) - count(DISTINCT seq) AS redelivered,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM sensor_readings GROUP BY id
"""


def feed_line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every text-feed line in UTF-16 code units."""
    return read_table(spark, folder, "feed_text").select("line_id", utf16_length("value").alias("length"))


FEED_LINE_LENGTHS_SQL = r"""
SELECT line_id, (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INT AS length
FROM feed_text
"""


def merged_reading_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the three reading feeds as typed readings, duplicates kept."""
    merged = merged_feeds(*(read_table(spark, folder, name) for name in ("sensor_readings", "sensor_lines", "sensor_messages")))
    return merged.select(feed_name("feed").alias("feed"), "source_seq", "id", "timestamp", "temperature")


CONNECT_NAMES_IDS_SQL = f"""
SELECT 'pairs' AS source, name AS value FROM name_pairs
UNION ALL
SELECT 'readings', id FROM ({SENSOR_FILE_LOAD_SQL})
"""


def connect_names_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Name/number pairs and sensor readings mapped onto one string output, unmatched."""
    pairs = read_table(spark, folder, "name_pairs").select(F.lit("pairs").alias("source"),
                                                           F.col("name").alias("value"))
    ids = (valid_readings(read_table(spark, folder, "sensor_lines"))
           .select(F.lit("readings").alias("source"), F.col("id").alias("value")))
    return pairs.unionByName(ids)


HIGH_LOW_ROUTING_SQL = f"""
SELECT CASE WHEN NOT isnan(temperature) AND temperature > 20 THEN 'hight' ELSE 'low' END AS label,
       seq, id, timestamp, temperature
FROM ({SENSOR_FILE_LOAD_SQL})
"""


def route_by_threshold(df: DataFrame, threshold: float = 20.0, high: str = "hight",
                       low: str = "low") -> DataFrame:
    """Tag each reading ``high`` when its temperature is strictly above ``threshold``.

    Exactly the threshold and NaN go to ``low``.
    """
    t = F.col("temperature")
    return df.withColumn("label", F.when(~F.isnan(t) & (t > F.lit(threshold)), F.lit(high))
                         .otherwise(F.lit(low)))


def high_low_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split valid readings into a high and a low branch, written as separate outputs."""
    routed = route_by_threshold(valid_readings(read_table(spark, folder, "sensor_lines")))
    out = work_path(spark, "high_low_routing", unique=True)
    written = write_labelled(routed.select("seq", "id", "timestamp", "temperature", "label"), out, "label")
    return written.select("label", "seq", "id", "timestamp", "temperature")


def line_basics(lines: DataFrame, prefix: str = "sensor_3") -> DataFrame:
    """Three outputs from one scan: each line's length, its comma fields and prefix matches.

    Columns: ``output, line_id, pos, text, length``.  Every line yields one
    array of output rows that is exploded, so the input is read once.
    """
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    length_row = F.struct(F.lit("length").alias("output"), null_int.alias("pos"), null_str.alias("text"),
                          utf16_length("value").alias("length"))
    field_rows = F.transform(java_split(F.col("value"), ","),
                             lambda f, i: F.struct(F.lit("field").alias("output"), i.alias("pos"),
                                                   f.alias("text"), null_int.alias("length")))
    prefix_row = F.struct(F.lit("prefix").alias("output"), null_int.alias("pos"),
                          F.col("value").alias("text"), null_int.alias("length"))
    prefix_rows = F.when(F.col("value").startswith(prefix), F.array(prefix_row)).otherwise(
        F.array().cast("array<struct<output:string,pos:int,text:string,length:int>>"))
    out = F.concat(F.array(length_row), field_rows, prefix_rows)
    return (lines.select("line_id", F.explode(out).alias("o"))
            .select(F.col("o.output").alias("output"), "line_id", F.col("o.pos").alias("pos"),
                    F.col("o.text").alias("text"), F.col("o.length").alias("length")))


LINE_BASICS_SQL = r"""
WITH l AS (
  SELECT line_id, value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM sensor_lines)
SELECT 'length' AS output, line_id, NULL::INT AS pos, NULL::VARCHAR AS text,
       (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INT AS length FROM l
UNION ALL
SELECT 'field', line_id, (i - 1)::INT, f[i], NULL::INT FROM l, range(1, len(f) + 1) r(i)
UNION ALL
SELECT 'prefix', line_id, NULL::INT, value, NULL::INT FROM l WHERE starts_with(value, 'sensor_3')
"""


def line_basics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line lengths, comma fields and ``sensor_3`` lines, each written to its own folder."""
    out = work_path(spark, "line_basics", unique=True)
    written = write_labelled(line_basics(read_table(spark, folder, "sensor_lines")), out, "output")
    return written.select("output", "line_id", "pos", "text", "length")


def sensor_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor ids that collide once trimmed and lower-cased, with their landed row counts.

    Ids are kept exactly as written everywhere else; this report lists the
    spellings (``SENSOR_12``, ``sensor_12 ``) that a cleanup would merge.
    One row per written id whose canonical form has more than one spelling.
    """
    r = readings(spark, folder).select("id")
    per_id = (r.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("canonical_id", F.lower(F.trim(F.col("id")))))
    spellings = per_id.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("spellings"))
    return (per_id.join(spellings.where(F.col("spellings") > 1), "canonical_id")
            .select("canonical_id", "id", "rows", "spellings"))


SENSOR_ID_VARIANTS_SQL = """
WITH p AS (SELECT id, count(*) AS rows, lower(trim(id)) AS canonical_id FROM sensor_readings GROUP BY id),
s AS (SELECT canonical_id, count(*) AS spellings FROM p GROUP BY canonical_id HAVING count(*) > 1)
SELECT canonical_id, id, rows, spellings FROM p JOIN s USING (canonical_id)
"""


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: lines, valid and rejected, event-time range and the largest landing lag.

    ``max_lag_seconds`` is the largest ``landed_at - timestamp`` over the
    file's valid readings: how stale the oldest reading was when it landed.
    """
    parsed = with_parse(read_table(spark, folder, "sensor_lines"))
    valid = F.col("reason").isNull()
    lag = clamped_difference(F.unix_seconds("landed_at"), "timestamp")
    return parsed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(~valid, 1)).alias("rejected_lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.min(F.when(valid, F.col("timestamp"))).alias("min_timestamp"),
        F.max(F.when(valid, F.col("timestamp"))).alias("max_timestamp"),
        F.max(F.when(valid, lag)).alias("max_lag_seconds"))


LANDING_FILE_SUMMARY_SQL = f"""
SELECT p.file_name, min(l.landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
       min(p.line_id) AS first_line_id, max(p.line_id) AS last_line_id,
       min(timestamp) FILTER (WHERE reason IS NULL) AS min_timestamp,
       max(timestamp) FILTER (WHERE reason IS NULL) AS max_timestamp,
       max(epoch(l.landed_at)::BIGINT - timestamp) FILTER (WHERE reason IS NULL) AS max_lag_seconds
FROM ({PARSED_LINES_SQL}) p JOIN sensor_lines l USING (line_id) GROUP BY p.file_name
"""
