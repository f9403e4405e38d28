
import pytest
from pyspark.sql import functions as F

from emberflow.operators import running
from emberflow.operators.routing import select_branch, union_all
from emberflow.operators.scan import plan_buckets
from emberflow.operators.words import tokens
from emberflow.plans.ingest import route_by_threshold
from emberflow.sources.lines import parse_lines, strict_readings
from emberflow.sources.tables import read_table
from emberflow.sources.text import read_text_lines, stream_text_lines
from tests.compare import rows_of_spark


def test_text_lines_keep_file_and_line_order(spark, tmp_path):
    # Made-up text files for the test.
    (tmp_path / "a.txt").write_text("first\nsecond\n\nfourth\n")
    (tmp_path / "b.txt").write_text("fifth\nsixth\n")
    rows = read_text_lines(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r.value for r in rows] == ["first", "second", "", "fourth", "fifth", "sixth"]
    assert len({r.seq for r in rows}) == 6


def test_text_stream_reads_landed_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.txt").write_text("sensor_1,100,20.5\nsensor_2,101,21.0\n")
    stream = stream_text_lines(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.value for r in got.collect()) == ["sensor_1,100,20.5", "sensor_2,101,21.0"]
    assert got.where(F.col("landed_at").isNull()).count() == 0


def test_strict_parse_fails_on_bad_line(spark):
    good = spark.createDataFrame([(1, "k,5,1.5")], "line_id long, value string")
    assert strict_readings(good).select("id", "timestamp", "temperature").collect()[0][1] == 5
    # Made-up malformed line for the test.
    bad = spark.createDataFrame([(1, "k,5,1.5"), (2, "k,x,1.5")], "line_id long, value string")
    with pytest.raises(Exception, match="unparsable reading line"):
        strict_readings(bad).collect()


def test_select_branch_and_union(spark, sf001):
    valid, _ = parse_lines(read_table(spark, sf001, "sensor_lines"))
    routed = route_by_threshold(valid)
    high, low = select_branch(routed, "hight"), select_branch(routed, "low")
    assert high.count() + low.count() == valid.count()
    merged = union_all(high, low, high, source="input")
    assert merged.count() == 2 * high.count() + low.count()


def test_table_forms_of_stream_jobs(spark, sf001):
    from pyspark.sql import Window
    text = read_table(spark, sf001, "feed_text")
    toks = tokens(text)
    small = plan_buckets(toks, "line_id", rows_per_bucket=5000)
    want = toks.withColumn("count", F.row_number().over(Window.partitionBy("word").orderBy("line_id", "pos")))
    for b in (None, small):
        got = running.running_word_count(toks, bucketing=b)
        assert rows_of_spark(got)[0] == rows_of_spark(want.select(*got.columns))[0]

    valid, _ = parse_lines(read_table(spark, sf001, "sensor_lines"))
    table = running.keyed_state_table(valid)
    row = table.where(F.col("count") == 12).first()
    assert row.history == [f"list{k}" for k in range(2, 12)]
    assert list(row.latest.keys()) == [row.id]
    first = table.where(F.col("count") == 1).first()
    assert first.history == []


def test_text_stream_landing_numbers_lines_across_batches(spark, tmp_path):
    import os
    from emberflow.streaming import jobs
    src = tmp_path / "in"
    src.mkdir()
    # Made-up gateway files for the test, landed one after another.
    files = [("gw-a.csv", ["sensor_1,100,20.5", "sensor_2,101,21.0"]),
             ("gw-b.csv", ["sensor_1,102,22.5"]),
             ("gw-c.csv", ["sensor_3,103,19.0", "", "sensor_1,104,30.0"])]

    def land(i):
        name, lines = files[i]
        path = src / name
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    land(0)
    land(1)
    out, state, ckpt = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    jobs.number_text_lines(stream_text_lines(spark, str(src), 1), out, state, ckpt)
    land(2)
    jobs.number_text_lines(stream_text_lines(spark, str(src), 1), out, state, ckpt)
    rows = spark.read.parquet(out).orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.value for r in rows] == ["sensor_1,100,20.5", "sensor_2,101,21.0", "sensor_1,102,22.5",
                                       "sensor_3,103,19.0", "", "sensor_1,104,30.0"]
