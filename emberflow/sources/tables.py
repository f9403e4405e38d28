"""Typed access to the plant's landed tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
select only the columns a job needs, so the scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_time", T.TimestampType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

FEED_TEXT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

SENSOR_TEMPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

SENSOR_TEMPS_VERSIONED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("version", T.LongType()),
])

NAME_PAIRS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("n", T.IntegerType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "sensor_messages": SENSOR_MESSAGES,
    "feed_text": FEED_TEXT,
    "sensor_temps": SENSOR_TEMPS,
    "sensor_temps_versioned": SENSOR_TEMPS_VERSIONED,
    "name_pairs": NAME_PAIRS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema (no inference)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table, a file or a folder of part files, as a stream with the fixed schema."""
    # Written as a pattern, since Spark streams a plain path only if it is a folder.
    return stream_folder(spark, table_path(folder, name)[:-1] + "[t]", name, max_files_per_trigger)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """All landed readings, copies, nulls and NaN included."""
    return read_table(spark, folder, "sensor_readings")


def complete_readings(df: DataFrame) -> DataFrame:
    """Readings usable by measuring operators: timestamp and temperature set."""
    return df.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())


def stream_folder(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of Parquet files that all hold rows of table ``name``.

    New files are picked up oldest first, at most ``max_files_per_trigger``
    per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
