"""Jump alerts over the three reading feeds together, in the order in which the plant got the readings.

Streams of different feeds run ahead of each other.  A reading therefore
waits until every feed has come past its arrival time; only then is it known
which reading of its sensor was the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.scan import Previous
from emberflow.session import apply_recommended_conf, job_path
from emberflow.sources.feeds import FEEDS, MERGED, feed_name, merged_feeds
from emberflow.sources.tables import stream_table
from emberflow.streaming import running
from emberflow.streaming.batches import BATCH, read_output, state_before, write_state

TIES = ("feed", "partition", "source_seq")
ALERTS = ("feed string, partition int, source_seq long, arrived_at timestamp, id string, timestamp long, "
          "previous_feed string, previous double, current double")


def merged_alerts(threshold: float = 10.0) -> running.Rule:
    """Readings whose temperature differs by more than ``threshold`` from their sensor's reading before, whatever its feed."""
    now, before = F.col("temperature"), F.col("before.temperature")
    jump = before.isNotNull() & ~F.isnan(before) & ~F.isnan(now) & (F.abs(now - before) > threshold)
    return running.Rule(
        ALERTS, lambda s: running.new_rows(
            s.where(jump), feed_name("feed").alias("feed"), "partition", "source_seq",
            F.timestamp_micros("arrived").alias("arrived_at"), "id", "timestamp",
            feed_name("before.feed").alias("previous_feed"), before.alias("previous"), now.alias("current")),
        order="arrived", ties=TIES,
        scans=[Previous("before", F.struct("feed", "temperature"), F.struct("arrived", *TIES))])


def alert_on_merged(merged: DataFrame, path: str, threshold: float = 10.0) -> None:
    """Write the alerts of all readings that every feed has come past to ``path``; a later call resumes."""
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        waiting = state_before(spark, f"{path}/waiting", batch_id, MERGED)
        rows = (df if waiting is None else df.union(waiting)).persist()  # each use would read and parse the batch again
        clocks = state_before(spark, f"{path}/clocks", batch_id, "feed int, arrived long")
        latest = rows.select("feed", "arrived")
        latest = (latest if clocks is None else latest.union(clocks)).groupBy("feed").agg(F.max("arrived").alias("arrived"))
        clock = {row.feed: row.arrived for row in latest.collect()}  # one row per feed
        passed = min(clock.values()) if len(clock) == len(FEEDS) else None
        ready = F.coalesce(F.col("arrived") < F.lit(passed), F.lit(False))
        running.advance(rows.where(ready), batch_id, merged_alerts(threshold), f"{path}/alerts", f"{path}/last", held=True)
        write_state(rows.where(~ready), f"{path}/waiting", batch_id)
        write_state(spark.createDataFrame(list(clock.items()), "feed int, arrived long"), f"{path}/clocks", batch_id)
        rows.unpersist()

    (merged.writeStream.foreachBatch(batch).option("checkpointLocation", f"{path}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def merged_alerts_so_far(spark: SparkSession, path: str, threshold: float = 10.0) -> DataFrame:
    """All alerts, those of readings that still wait for other feeds included."""
    waiting = state_before(spark, f"{path}/waiting", 1 << 62, MERGED)
    found = read_output(spark, f"{path}/alerts", ALERTS).drop(BATCH)
    if waiting is None:
        return found
    return found.union(running.preview(waiting, merged_alerts(threshold), f"{path}/last"))


def merged_feeds_jump_alert_job(spark: SparkSession, folder: str, threshold: float = 10.0, run: str | None = None) -> DataFrame:
    """Ten-degree jumps between consecutive readings of a sensor, whichever feeds they came through."""
    apply_recommended_conf(spark)
    path = job_path(spark, "merged_feed_alerts", run)
    merged = merged_feeds(*(stream_table(spark, folder, name) for name in ("sensor_readings", "sensor_lines", "sensor_messages")))
    alert_on_merged(merged, path, threshold)
    return merged_alerts_so_far(spark, path, threshold)
