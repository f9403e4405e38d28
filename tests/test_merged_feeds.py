"""The three reading feeds merged: every row once, and alerts in arrival order however fast each feed is read."""

import math
import random
import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from emberflow.plans import ingest
from emberflow.sources.tables import SCHEMAS, read_table
from emberflow.streaming import feeds

TABLES = ("sensor_readings", "sensor_lines", "sensor_messages")


def brute_alerts(rows, threshold=10.0):
    """One pass over each sensor's readings in a plain loop."""
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.id].append(r)
    for own in by_id.values():
        own.sort(key=lambda r: (r.arrived, r.feed, -1 if r.partition is None else r.partition, r.source_seq))
        for before, now in zip(own, own[1:]):
            if abs(now.temperature - before.temperature) > threshold:  # never true of NaN
                yield (feeds.FEEDS[now.feed], now.partition, now.source_seq, now.arrived, now.id, now.timestamp,
                       feeds.FEEDS[before.feed], before.temperature, now.temperature)


def alerts(frame):
    return Counter(tuple(r) for r in frame.withColumn("arrived_at", F.unix_micros("arrived_at")).collect())


def test_alerts_over_all_feeds_match_a_plain_loop(spark, sf001):
    merged = feeds.merged_feeds(*(read_table(spark, sf001, name) for name in TABLES))
    want = Counter(brute_alerts(merged.collect()))
    got = alerts(feeds.merged_feeds_jump_alert_job(spark, sf001))
    assert got == want
    assert sum(1 for row in want if row[0] != row[6]) > 10


def write_feeds(spark, folder, readings, lines, records):
    """Made-up rows as the next file of each feed; times are seconds after ten o'clock."""
    at = lambda name: f"timestampadd(SECOND, {name}, timestamp'2024-03-04 10:00:00')"
    frames = {
        "sensor_readings": spark.createDataFrame(readings, "seq long, id string, timestamp long, temperature double, t int")
                                .selectExpr("seq", "id", "timestamp", "temperature", f"{at('t')} AS arrival_time"),
        "sensor_lines": spark.createDataFrame(lines, "line_id long, value string, t int")
                             .selectExpr("line_id", "'f' AS file_name", f"{at('t')} AS landed_at", "value"),
        "sensor_messages": spark.createDataFrame(records, "topic string, partition int, offset long, value string, t int")
                                .selectExpr("topic", "partition", "offset", f"{at('t')} AS timestamp",
                                            "CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value"),
    }
    for name, frame in frames.items():
        assert frame.columns == SCHEMAS[name].names
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_feeds_that_run_ahead_and_restarts_change_nothing(spark, tmp_path):
    draw = random.Random(2)
    ids, temps = ["a", "b", "A"], [1.0, 12.5, 30.0, math.nan]
    pick = lambda: (draw.choice(ids), draw.choice(temps))
    seq, name_of_run = 0, uuid.uuid4().hex
    for lag in (0, 40, 0):  # in the second run the lines are far ahead of the others
        rows = [[], [], []]
        for t in range(30):
            for feed in range(3):
                seq += 1
                (sensor, temp), when = pick(), seq // 3 + (lag if feed == 1 else 0)
                if feed == 0:
                    rows[0].append((seq, sensor, seq, temp, when))
                elif feed == 1:
                    rows[1].append((seq, f"{sensor},{seq},{temp}", when))
                else:
                    rows[2].append(("plant.readings", seq % 2, seq, f"{sensor},{seq},{temp}", when))
        if lag == 0 and seq > 100:  # the lines go on from where they ran ahead to
            rows[1] = [(line, value, t + 40) for line, value, t in rows[1]]
        write_feeds(spark, tmp_path, *rows)
        got = alerts(feeds.merged_feeds_jump_alert_job(spark, str(tmp_path), run=name_of_run))
        merged = feeds.merged_feeds(*(read_table(spark, str(tmp_path), name) for name in TABLES))
        assert got == Counter(brute_alerts(merged.collect()))
        assert got


def test_merged_feeds_keep_every_usable_row(spark, tmp_path):
    write_feeds(spark, tmp_path,
                [(1, "a", 10, 1.0, 0), (1, "a", 10, 1.0, 0), (2, "a", None, 1.0, 0), (3, "a", 11, None, 0), (4, "b", 12, math.inf, 0)],
                [(1, "a,10,1.0", 0), (2, "a,10,1.0", 0), (3, "a,x,1.0", 0)],
                [("plant.readings", 0, 7, "a,10,1.0", 0), ("plant.readings", 0, 7, "a,10,1.0", 0),
                 ("plant.readings.retry", 0, 8, "a,10,1.0", 0), ("plant.readings", 1, 7, "", 0)])
    got = Counter(tuple(r) for r in ingest.merged_reading_feeds(spark, str(tmp_path)).collect())
    same = ("a", 10, 1.0)
    assert got == {("readings", 1, *same): 2, ("readings", 4, "b", 12, math.inf): 1, ("lines", 1, *same): 1,
                   ("lines", 2, *same): 1, ("messages", 7, *same): 2}
