"""Jobs that run user functions through the operators of :mod:`emberflow.operators.custom`.

Each job plugs a small user function into an operator; the functions
reproduce built-in jobs (running maximum, window mean, window count), so
their output can be checked against those.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emberflow.operators import custom
from emberflow.operators.windows import with_processing_window
from emberflow.sources.lines import valid_readings
from emberflow.sources.tables import complete_readings, read_table, readings

SUBTASK_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                            T.StructField("subtask", T.IntegerType())])


def subtask_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each valid reading with the index of the parallel task that handled it."""
    def tag(resource, batch: pd.DataFrame, subtask: int) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "subtask": subtask}).astype({"subtask": "int32"})

    df = valid_readings(read_table(spark, folder, "sensor_lines")).select("seq", "id")
    return custom.partition_map(df, tag, SUBTASK_OUT)


FOLD_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                         T.StructField("timestamp", T.LongType()), T.StructField("max_temperature", T.DoubleType())])


def running_reduce_step(state, row):
    """A user fold: keep the highest temperature so far (NaN above all) and emit it with the row."""
    t = row["temperature"]
    if state is None or math.isnan(t) or (not math.isnan(state) and t > state):
        state = t
    return state, [{"seq": row["seq"], "id": row["id"], "timestamp": row["timestamp"], "max_temperature": state}]


def max_state(a, b):
    """Combine two running-maximum states (the fold is associative, NaN above all)."""
    if a is None or b is None:
        return b if a is None else a
    if math.isnan(a) or math.isnan(b):
        return float("nan")
    return max(a, b)


def keyed_fold_job(spark: SparkSession, folder: str) -> DataFrame:
    """A user's ordered fold per sensor over the landed readings (here: the running maximum).

    The fold states combine, so the fold runs in seq ranges and a busy
    sensor is spread over many tasks.
    """
    df = complete_readings(readings(spark, folder)).select("seq", "id", "timestamp", "temperature")
    return custom.keyed_fold(df, ["id"], "seq", lambda: None, running_reduce_step, FOLD_OUT, combine=max_state)


class Mean(custom.Aggregate):
    """The incremental mean: accumulator ``(sum, count)``; merge adds both."""

    def create(self):
        return (0.0, 0)

    def add(self, acc, value):
        return (acc[0] + value, acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def _arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    df = complete_readings(readings(spark, folder)).select("seq", "id", "timestamp", "temperature", "arrival_time")
    return with_processing_window(df, "5 seconds", "arrival_time")


def window_aggregate_udf(spark: SparkSession, folder: str) -> DataFrame:
    """A user's incremental aggregate (the mean) per sensor per five-second arrival window."""
    return custom.window_aggregate(_arrival_windows(spark, folder), ["id", "window_start", "window_end"],
                                   "temperature", Mean(), T.DoubleType(), "avg_temperature")


APPLY_OUT = T.StructType([T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
                          T.StructField("window_end", T.TimestampType()), T.StructField("readings", T.LongType())])


def count_window(key: tuple, rows: pd.DataFrame) -> list[tuple]:
    """A user window function: emit the key, the window and its number of readings."""
    return [(key[0], key[1], key[2], len(rows))]


def window_apply_udf(spark: SparkSession, folder: str) -> DataFrame:
    """A user's window function given each sensor's five-second arrival window with all its rows."""
    return custom.window_apply(_arrival_windows(spark, folder), ["id", "window_start", "window_end"],
                               count_window, APPLY_OUT)
