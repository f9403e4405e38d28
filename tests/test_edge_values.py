"""Lines and timestamps at the edge of what the parse rule allows."""

import pytest

from emberflow.functions.text import java_split
from emberflow.operators.lateness import window_results
from emberflow.operators.scan import RunningMax, keyed_scan
from emberflow.operators.windows import with_event_window
from emberflow.plans import ingest, lateness, upkeep, windows
from emberflow.sources.lines import with_parse
from emberflow.streaming import jobs
from emberflow.streaming.batches import read_output
from emberflow.streaming.lateness import event_window_lateness_job
from pyspark.sql import functions as F


@pytest.mark.parametrize("line, reason", [
    ("a,123,20", None), ("a,123\n,20", "timestamp"), ("a,1,\r", "temperature"), ("a,1,2\r", None), ("a,1,\n", "temperature"),
    ("a,1,", "fields"), ("a,9223372036854775807,1", None), ("a,9223372036854775808,1", "timestamp"),
])
def test_parse_rule_judges_whole_fields(spark, line, reason):
    assert with_parse(spark.createDataFrame([(line,)], "value string")).first().reason == reason


def test_only_the_separator_is_dropped_at_the_end(spark):
    rows = spark.createDataFrame([("w \r",), ("w  ",), ("  ",), ("",), (" w",)], "v string")
    assert [r[0] for r in rows.select(java_split("v", " ")).collect()] == [["w", "\r"], ["w"], [], [""], ["", "w"]]


def test_window_results_with_far_apart_timestamps(spark):
    times = [100, 5 * 10**18, 101, 9 * 10**18, -4 * 10**18]
    rows = spark.createDataFrame([(i, "a", t, 20.0) for i, t in enumerate(times)],
                                 "seq long, id string, timestamp long, temperature double")
    results = {(r.kind, r.timestamp): r.emitted_after for r in window_results(rows).collect()}
    assert results == {("on_time", 100): 1, ("on_time", 5 * 10**18): 3, ("late", 101): 2, ("on_time", 9 * 10**18): None,
                       ("late", -4 * 10**18): 4}


def test_scan_shuffles_the_readings_once_and_keeps_null_keys(spark):
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else "a", float(i % 7)) for i in range(60)],
                                 "seq long, id string, temperature double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scanned = keyed_scan(rows, ["id"], [RunningMax("top", F.col("temperature"))], rows_per_bucket=5)
        got = {r.seq: r.top for r in scanned.collect()}
        plan = scanned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: max(float(j % 7) for j in range(i + 1) if (j % 3 == 0) == (i % 3 == 0)) for i in range(60)}
    # One exchange of the readings; the three others carry one row per key and range.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("Exchange hashpartitioning") == 4


def test_late_files_lose_nothing(spark, tmp_path):
    # Made-up landing files: the second holds an offset below the first one's, and a window 30 minutes older.
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    for offsets in ((1, 2, 9), (5, 9, 10)):
        spark.createDataFrame([("t", 0, o, None, None, bytearray(b"x")) for o in offsets], schema).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic")
    jobs.land_topic(stream, f"{tmp_path}/landed", f"{tmp_path}/landed_checkpoint", topic="t")
    landed = read_output(spark, f"{tmp_path}/landed", jobs.LANDED_RECORDS)
    assert sorted(r.offset for r in landed.collect()) == [1, 2, 5, 9, 10]

    schema = "id string, temperature double, landed_at timestamp"
    for minute, value in ((40, 1.0), (10, 2.0), (40, 4.0)):
        spark.sql(f"SELECT 'a' id, {value}D temperature, timestamp'2024-03-04 10:{minute}:00' landed_at").write.mode(
            "append").parquet(f"{tmp_path}/lines")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/lines")
    jobs.processing_window_avg(stream, f"{tmp_path}/windows", f"{tmp_path}/windows_checkpoint")
    windows = jobs.window_averages(spark, f"{tmp_path}/windows").collect()
    assert sorted((r.readings, r.avg_temperature) for r in windows) == [(1, 2.0), (2, 2.5)]


LIMITS = [-(1 << 63), -(1 << 63) + 3, 1_700_000_000, (1 << 63) - 4, (1 << 63) - 1]


def test_windows_at_the_limits_of_a_long(spark):
    rows = spark.createDataFrame([(t,) for t in LIMITS], "timestamp long")
    for size, offset in ((10, 0), (10, 1), (3600, 0)):
        for row in with_event_window(rows, size, offset).collect():
            start = row.timestamp - (row.timestamp - offset) % size
            assert row.window_start == max(start, -(1 << 63))
            assert row.window_end == min(start + size, (1 << 63) - 1)


def test_jobs_accept_the_smallest_and_largest_timestamp(spark, tmp_path):
    # Made-up readings: one sensor whose clock jumps to both ends of what a line may hold.
    times = [1_700_000_000, LIMITS[-1], LIMITS[0], 1_700_000_001]
    spark.sql("SELECT timestamp'2024-03-04 10:00:00' at").createOrReplaceTempView("arrival")
    spark.createDataFrame([(i, "a", t, 20.0 + i) for i, t in enumerate(times)],
                          "seq long, id string, timestamp long, temperature double").join(
        spark.table("arrival")).withColumnRenamed("at", "arrival_time").coalesce(1).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    spark.createDataFrame([(i, "f", f"a,{t},{20.0 + i}") for i, t in enumerate(times)],
                          "line_id long, file_name string, value string").join(
        spark.table("arrival")).selectExpr("line_id", "file_name", "at AS landed_at", "value").coalesce(1).write.parquet(
        f"{tmp_path}/sensor_lines.parquet")
    folder = str(tmp_path)
    assert windows.event_window_hottest(spark, folder).count() == 3
    assert {r.readings for r in windows.hourly_sensor_stats(spark, folder).collect()} == {1, 2}
    kinds = {r.seq: r.kind for r in lateness.lateness_classification(spark, folder).collect()}
    assert kinds == {0: "on_time", 1: "on_time", 2: "late", 3: "late"}
    assert [tuple(r)[1:] for r in lateness.late_readings_by_sensor(spark, folder).collect()] == [(4, 2, 0, 2, LIMITS[-1])]
    results = {(r.kind, r.seq): r.emitted_after for r in lateness.event_window_results(spark, folder).collect()}
    assert results == {("on_time", 0): 1, ("on_time", 1): None, ("late", 2): 2, ("late", 3): 3}
    streamed = {(r.kind, r.seq): r.emitted_after for r in event_window_lateness_job(spark, folder).collect()}
    assert streamed == results
    assert ingest.landing_file_summary(spark, folder).first().max_lag_seconds == LIMITS[-1]
    assert upkeep.readings_archive_job(spark, folder).count() == 3
