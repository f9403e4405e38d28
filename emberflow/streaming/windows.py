"""A user's functions over the arrival windows of a stream.

A window closes once a later file lands than its end.  Its readings then go
through the functions, and its state is dropped, so no run reads them again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberflow.operators.custom import Aggregate, window_aggregate, window_apply
from emberflow.operators.windows import with_processing_window
from emberflow.plans.custom import Mean
from emberflow.plans.ingest import PARSED_LINES_SQL
from emberflow.session import apply_recommended_conf, job_path
from emberflow.sources.lines import with_parse
from emberflow.sources.tables import stream_table
from emberflow.streaming.batches import BATCH, read_output, state_before, write_batch, write_state
from emberflow.streaming.running import OutOfOrderError

STORED = "seq long, id string, temperature double, landed_at timestamp"
READING = ["seq", "id", "temperature", "landed_at"]
GROUP = ["id", "window_start", "window_end"]
RESULTS = "function string, id string, window_start timestamp, window_end timestamp, seq long, value double"
RESULT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("seq", T.LongType()), T.StructField("value", T.DoubleType())])


def landed_readings(lines: DataFrame) -> DataFrame:
    """The valid readings of landed lines, in the columns of ``STORED``."""
    return with_parse(lines).where(F.col("reason").isNull()).select(
        F.col("line_id").alias("seq"), "id", "temperature", "landed_at")


def temperature_steps(key: tuple, rows: pd.DataFrame) -> list[tuple]:
    """The change of each reading, in the order given, from the one before it in its window; null for the first."""
    values = rows["temperature"].tolist()
    steps = [None, *(now - before for before, now in zip(values, values[1:]))]
    return [(*key, seq, step) for seq, step in zip(rows["seq"].tolist(), steps)]


def window_functions(stored: DataFrame, aggregate: Aggregate, function: Callable[[tuple, pd.DataFrame], list[tuple]],
                     duration: str = "5 seconds") -> DataFrame:
    """One row per window from the aggregate, and whatever rows the function emits for its readings, given by seq."""
    windows = with_processing_window(stored, duration, "landed_at").select(*GROUP, "seq", "temperature")
    totals = window_aggregate(windows, GROUP, "temperature", aggregate, T.DoubleType(), "value")
    columns = ["function", *GROUP, "seq", "value"]
    return (totals.withColumns({"function": F.lit("aggregate"), "seq": F.lit(None).cast("long")}).select(columns)
            .union(window_apply(windows, GROUP, function, RESULT, "seq").withColumn("function", F.lit("apply")).select(columns)))


def run_windows(readings: DataFrame, out: str, state: str, checkpoint: str, aggregate: Aggregate,
                function: Callable[[tuple, pd.DataFrame], list[tuple]], duration: str = "5 seconds") -> None:
    """Write the functions' results for every window that has closed; a later call resumes.

    Readings of open windows wait in ``state``.  Files must land in order: a
    reading of a window that has closed in an earlier batch fails the stream.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark, rows = df.sparkSession, df.select(*READING).persist()
        clock = state_before(spark, f"{state}/clock", batch_id, "landed_at timestamp")
        before = clock.first()[0] if clock is not None else None
        now = max(filter(None, [before, rows.agg(F.max("landed_at")).first()[0]]), default=None)
        end = F.window("landed_at", duration)["end"]
        if before is not None:
            late = rows.where(end <= F.lit(before)).first()
            if late is not None:
                raise OutOfOrderError(f"seq {late.seq} of {late.landed_at} arrived after its window had closed")
        waiting = state_before(spark, f"{state}/open", batch_id, STORED)
        both = rows if waiting is None else rows.union(waiting)
        closed = F.coalesce(end <= F.lit(now), F.lit(False))
        write_batch(window_functions(both.where(closed), aggregate, function, duration), out, batch_id)
        write_state(both.where(~closed), f"{state}/open", batch_id)
        write_state(spark.createDataFrame([(now,)], "landed_at timestamp"), f"{state}/clock", batch_id)
        rows.unpersist()

    (readings.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def open_readings(spark: SparkSession, state: str) -> DataFrame:
    """The readings of windows that are still open."""
    found = state_before(spark, f"{state}/open", 1 << 62, STORED)
    return spark.createDataFrame([], STORED) if found is None else found


def user_window_functions_job(spark: SparkSession, folder: str, aggregate: Aggregate | None = None,
                              function: Callable[[tuple, pd.DataFrame], list[tuple]] = temperature_steps,
                              run: str | None = None) -> DataFrame:
    """A user's aggregate and window function over each sensor's five-second landing windows.

    Windows still open at the end of the input are shown as they stand.
    """
    apply_recommended_conf(spark)
    path, aggregate = job_path(spark, "user_windows", run), aggregate or Mean()
    run_windows(landed_readings(stream_table(spark, folder, "sensor_lines")), f"{path}/results", f"{path}/state",
                f"{path}/checkpoint", aggregate, function)
    closed = read_output(spark, f"{path}/results", RESULTS).drop(BATCH)
    return closed.union(window_functions(open_readings(spark, f"{path}/state"), aggregate, function).select(closed.columns))


USER_WINDOW_FUNCTIONS_SQL = f"""
WITH rows AS (SELECT seq, id, temperature, to_timestamp(floor(epoch_us(landed_at) / 5000000) * 5) AS window_start
              FROM ({PARSED_LINES_SQL}) p JOIN sensor_lines USING (line_id) WHERE reason IS NULL)
SELECT 'aggregate' AS function, id, window_start, window_start + INTERVAL 5 SECOND AS window_end, NULL::BIGINT AS seq,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS value FROM rows GROUP BY ALL
UNION ALL
SELECT 'apply', id, window_start, window_start + INTERVAL 5 SECOND, seq,
       temperature - lag(temperature) OVER (PARTITION BY id, window_start ORDER BY seq) FROM rows
"""
