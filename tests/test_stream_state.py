"""Stream state over several batches and a restart: windows close once, silent sensors expire, offsets land once."""

import math

import pytest
from pyspark.sql import functions as F

from emberflow.plans.custom import Mean
from emberflow.streaming import expiry, jobs, windows
from emberflow.streaming.batches import read_output

START = "timestamp'2024-03-04 10:00:00'"


def add_file(spark, path, rows, schema, at):
    """Write rows as the next file; ``at`` becomes seconds after START under the given column names."""
    frame = spark.createDataFrame(rows, schema)
    for name in at:
        frame = frame.selectExpr(*[c for c in frame.columns if c != name], f"timestampadd(SECOND, {name}, {START}) AS {name}")
    frame.coalesce(1).write.mode("append").parquet(str(path))


def stream(spark, path):
    schema = spark.read.parquet(str(path)).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(path))


def test_each_window_reaches_the_functions_once(spark, tmp_path):
    seen = tmp_path / "seen"
    seen.mkdir()

    def note(key, rows):
        (seen / f"{key[0]}-{key[1].second}-{len(rows)}-{len(list(seen.iterdir()))}").touch()
        return [(*key, int(rows["seq"].max()), float(len(rows)))]

    def add(*rows):
        add_file(spark, tmp_path / "src", rows, "seq long, id string, temperature double, landed_at int", ["landed_at"])

    def run():
        windows.run_windows(stream(spark, tmp_path / "src"), f"{tmp_path}/out", f"{tmp_path}/state", f"{tmp_path}/ckpt",
                            Mean(), note)
        rows = read_output(spark, f"{tmp_path}/out", windows.RESULTS).where("function = 'apply'").collect()
        return sorted((r.id, r.window_start.second, r.value) for r in rows)

    add((1, "a", 1.0, 0), (2, "b", 2.0, 1))
    add((3, "a", 3.0, 4))
    assert run() == []
    add((4, "a", 5.0, 5))
    assert run() == [("a", 0, 2.0), ("b", 0, 1.0)]
    add((5, "b", 7.0, 12))
    assert run() == [("a", 0, 2.0), ("a", 5, 1.0), ("b", 0, 1.0)]
    assert sorted(p.name.rsplit("-", 1)[0] for p in seen.iterdir()) == ["a-0-2", "a-5-1", "b-0-1"]
    assert [r.seq for r in windows.open_readings(spark, f"{tmp_path}/state").collect()] == [5]
    means = read_output(spark, f"{tmp_path}/out", windows.RESULTS).where("function = 'aggregate'").collect()
    assert {(r.id, r.window_start.second): r.value for r in means} == {("a", 0): 2.0, ("b", 0): 2.0, ("a", 5): 5.0}
    add((6, "a", 1.0, 6))
    with pytest.raises(Exception, match="arrived after its window had closed"):
        run()


def test_silent_sensors_expire_across_batches(spark, tmp_path):
    def add(*rows):
        add_file(spark, tmp_path / "src", rows, "seq long, id string, temperature double, arrival_time int", ["arrival_time"])

    def run():
        expiry.expire_silent(stream(spark, tmp_path / "src"), f"{tmp_path}/trace", f"{tmp_path}/state", f"{tmp_path}/ckpt", 60)
        found = expiry.expiry_trace(spark, f"{tmp_path}/trace", f"{tmp_path}/state", 60).collect()
        return sorted((r.id, r.life, r.readings, r.max_temperature, r.expired_at is not None) for r in found)

    add((1, "a", 5.0, 0), (2, "b", 1.0, 10))
    add((3, "a", 4.0, 60))
    assert run() == [("a", 1, 2, 5.0, False), ("b", 1, 1, 1.0, False)]
    add((4, "b", 2.0, 71))
    assert run() == [("a", 1, 2, 5.0, False), ("b", 1, 1, 1.0, True), ("b", 2, 1, 2.0, False)]
    add((5, "c", 2.0, 200))
    assert run() == [("a", 1, 2, 5.0, True), ("b", 1, 1, 1.0, True), ("b", 2, 1, 2.0, True), ("c", 1, 1, 2.0, False)]
    add((6, "b", 2.0, 90))
    with pytest.raises(Exception, match="arrived after one of"):
        run()


def test_expiry_reads_each_reading_once(spark, tmp_path):
    add_file(spark, tmp_path / "src", [(i, "ab"[i % 2], float(i), 40 * i) for i in range(20)],
             "seq long, id string, temperature double, arrival_time int", ["arrival_time"])
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(value):
        read.add(1)
        return value

    rows = stream(spark, tmp_path / "src").withColumn("id", noted.asNondeterministic()("id"))
    expiry.expire_silent(rows, f"{tmp_path}/trace", f"{tmp_path}/state", f"{tmp_path}/ckpt", 60)
    assert expiry.expiry_trace(spark, f"{tmp_path}/trace", f"{tmp_path}/state", 60).count() == 20
    assert read.value == 20


@pytest.mark.parametrize("retention", [0, 1, 7, 60])
def test_lives_are_the_same_from_readings_and_from_short_parts(spark, retention):
    # Null ids, copies, equal arrival times out of seq order, NaN and times before 1970.
    rows = [(None if i % 5 == 0 else "ab"[i % 2], s, s, 1, t, t, at, at) for i, (s, t, at) in enumerate(
        [(9, 1.0, -61), (8, math.nan, -61), (8, math.nan, -61), (1, 5.0, -1), (2, 4.0, 0), (3, 3.0, 6), (4, 2.0, 7), (5, 2.0, 8),
         (6, 1.0, 15), (7, -0.5, 22), (10, 8.0, 60), (11, 9.0, 61), (12, 1.0, 121), (14, 2.0, 182), (13, 3.0, 182)] * 2)]
    readings = spark.createDataFrame(rows, expiry.LIFE)
    short = expiry.short_parts(readings, retention)
    found = [sorted(map(str, expiry.lives(parts, retention).collect())) for parts in (readings, short)]
    assert found[0] == found[1]
    assert short.count() <= readings.count()


def test_offsets_land_once_without_reading_landed_records(spark, tmp_path):
    schema = "topic string, partition int, offset long, timestamp int, key binary, value binary"
    record = lambda partition, offset: ("t", partition, offset, offset % 50, None, bytearray(b"%d" % offset))
    batches = [[(0, 0), (0, 1), (0, 32768), (1, 32769)], [(0, 1), (0, 7), (0, 32768), (0, 99999)],
               [(0, 0), (1, 0), (1, 32769), (0, 8), (0, 10**15)], [(0, 8), (0, 10**15), (0, 10**15)]]
    for batch in batches:
        add_file(spark, tmp_path / "src", [record(*r) for r in batch], schema, ["timestamp"])
        jobs.land_topic(stream(spark, tmp_path / "src"), f"{tmp_path}/out", f"{tmp_path}/ckpt", "t")
    landed = read_output(spark, f"{tmp_path}/out", jobs.LANDED_RECORDS).collect()
    assert sorted((r.partition, r.offset) for r in landed) == sorted({r for batch in batches for r in batch})
    assert all(r.value == str(r.offset) for r in landed)
