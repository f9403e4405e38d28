"""Parse rule for gateway reading lines (``id,timestamp,temperature``).

A line is split on commas with trailing empty fields dropped.  It is valid
when at least three fields remain, field 2 is an optional sign and ASCII
digits that fit a signed 64-bit integer, and field 3 (surrounding white
space ignored) is a decimal number with optional exponent, or NaN or
Infinity, with optional sign.  Fields after the third are ignored.  Every
other line is quarantined with the first failing reason: ``fields``, then
``timestamp``, then ``temperature``.

The rule is a handful of built-in expressions, so parsing runs inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.functions.text import java_split

TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"
# Surrounding white space, an optional sign, then a decimal number with an
# optional exponent, or NaN or Infinity.
TEMPERATURE_PATTERN = (
    r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z")

REASON_FIELDS = "fields"
REASON_TIMESTAMP = "timestamp"
REASON_TEMPERATURE = "temperature"


def with_parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``timestamp``, ``temperature`` and ``reason`` to ``df``.

    Intermediate columns are dropped again; ``reason`` is null when valid.
    """
    fields = java_split(F.col(value), ",")
    staged = df.withColumn("_fields", fields)
    staged = (staged
              .withColumn("_raw_ts", F.get(F.col("_fields"), 1))
              .withColumn("_raw_temp", F.get(F.col("_fields"), 2)))
    staged = (staged
              .withColumn("_ts", F.when(F.col("_raw_ts").rlike(TIMESTAMP_PATTERN),
                                        F.col("_raw_ts").try_cast("bigint")))
              .withColumn("_temp", F.when(F.col("_raw_temp").rlike(TEMPERATURE_PATTERN),
                                          F.regexp_replace(F.col("_raw_temp"), r"^\s+|\s+\z", "").try_cast("double"))))
    reason = (F.when(F.size("_fields") < 3, F.lit(REASON_FIELDS))
               .when(F.col("_ts").isNull(), F.lit(REASON_TIMESTAMP))
               .when(F.col("_temp").isNull(), F.lit(REASON_TEMPERATURE)))
    return (staged
            .withColumn("reason", reason)
            .withColumn("id", F.when(F.col("reason").isNull(), F.col("_fields").getItem(0)))
            .withColumn("timestamp", F.when(F.col("reason").isNull(), F.col("_ts")))
            .withColumn("temperature", F.when(F.col("reason").isNull(), F.col("_temp")))
            .drop("_fields", "_raw_ts", "_raw_temp", "_ts", "_temp"))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``sensor_lines`` rows into valid readings and a quarantine.

    Returns ``(readings, quarantine)``: readings have ``seq, id, timestamp,
    temperature`` with ``seq = line_id``; the quarantine keeps ``line_id,
    file_name, value, reason``.  Together they hold every input line once.
    """
    parsed = with_parse(lines)
    valid = (parsed.where(F.col("reason").isNull())
             .select(F.col("line_id").alias("seq"), "id", "timestamp", "temperature"))
    rejected = (parsed.where(F.col("reason").isNotNull())
                .select("line_id", "file_name", "value", "reason"))
    return valid, rejected


def valid_readings(lines: DataFrame) -> DataFrame:
    """Only the valid readings of ``sensor_lines`` (see :func:`parse_lines`)."""
    return parse_lines(lines)[0]


def strict_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Readings of ``lines`` that fail the query on the first line that does not parse.

    For feeds that must be clean; :func:`parse_lines` quarantines instead.
    Output: ``id, timestamp, temperature`` plus the input's other columns.
    """
    parsed = with_parse(lines, value)
    checked = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unparsable reading line ("), F.col("reason"), F.lit("): "),
                               F.col(value))))
    return parsed.where(checked).drop("reason")
