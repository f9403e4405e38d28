"""Stream forms must equal the table forms, whatever the batch cuts and restarts."""

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from emberflow.sources.lines import parse_lines
from emberflow.sources.tables import read_table, stream_folder
from emberflow.streaming import jobs


def _land(folder, files):
    """Write each Arrow table of ``files`` as one Parquet file, in order, oldest mtime first."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, part) in enumerate(files):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def landing(sf001):
    """sensor_lines split into its landing files, first half and second half."""
    t = pq.read_table(os.path.join(sf001, "sensor_lines.parquet")).sort_by("line_id")
    df = t.to_pandas()
    names = list(df.groupby("file_name", sort=False)["line_id"].min().sort_values().index)
    import pyarrow as pa
    parts = [(n, pa.Table.from_pandas(df[df.file_name == n], schema=t.schema, preserve_index=False)) for n in names]
    root = tempfile.mkdtemp(prefix="landing-")
    return root, parts


def _stream_twice(spark, landing, build, out_cols=None):
    """Run ``build(stream, out, checkpoint)`` over half the files, stop, then over all."""
    root, parts = landing
    run = tempfile.mkdtemp(prefix="run-", dir=root)
    src = os.path.join(run, "src")
    half = len(parts) // 2
    _land(src, parts[:half])
    stream = stream_folder(spark, src, "sensor_lines", max_files_per_trigger=1)
    build(stream, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    for i, (name, part) in enumerate(parts[half:], start=half):
        path = os.path.join(src, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = stream_folder(spark, src, "sensor_lines", max_files_per_trigger=2)
    build(stream, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    return os.path.join(run, "out")


def _same(a, b):
    from tests.compare import rows_of_spark
    got, _ = rows_of_spark(a)
    want, _ = rows_of_spark(b.select(*a.columns))
    assert got == want, (sum((got - want).values()), sum((want - got).values()))


def _valid(spark, sf001):
    return parse_lines(read_table(spark, sf001, "sensor_lines"))[0]


def test_line_landing_stream(spark, sf001, landing):
    out = _stream_twice(spark, landing, lambda s, o, c: jobs.land_lines(s, o, c))
    landed = spark.read.parquet(out)
    valid, rejected = parse_lines(read_table(spark, sf001, "sensor_lines"))
    got = landed.where("output = 'readings'").select(F.col("line_id").alias("seq"), "id", "timestamp", "temperature")
    _same(got, valid)
    got_q = landed.where("output = 'quarantine'").select("line_id", "file_name", "value", "reason")
    _same(got_q, rejected)


def test_registered_stream_jobs_run(spark, sf0001):
    for job in (jobs.word_count_stream_job, jobs.word_totals_stream, jobs.latest_reading_table_upsert_stream,
                jobs.processing_window_avg_job, jobs.kafka_topic_landing_job, jobs.kafka_jump_alert_job,
                jobs.sensor_line_stream_landing):
        assert job(spark, sf0001).count() > 0


STREAM_CASES = [
    ("rolling_hottest_job", "ROLLING_HOTTEST_SQL"),
    ("rolling_max_job", "ROLLING_MAX_SQL"),
    ("jump_alert_job", "JUMP_ALERT_STREAM_SQL"),
    ("count_window_avg_job", "COUNT_WINDOW_AVG_SQL"),
    ("global_count_job", "GLOBAL_COUNT_SQL"),
    ("processing_window_avg_job", "PROCESSING_WINDOW_AVG_SQL"),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_jobs_match_sql(spark, sf001, job, sql):
    from tests.compare import assert_same
    assert assert_same(getattr(jobs, job)(spark, sf001), sf001, getattr(jobs, sql)) > 0


def test_running_word_count_matches_sql(spark, sf001):
    from tests.compare import assert_same
    from emberflow.plans.words import RUNNING_WORD_COUNT_SQL
    assert assert_same(jobs.word_count_stream_job(spark, sf001), sf001, RUNNING_WORD_COUNT_SQL) > 0


def test_lateness_stream_job_matches_sql(spark, sf001):
    from tests.compare import assert_same
    from emberflow.streaming import lateness as stream_lateness
    assert assert_same(stream_lateness.event_window_lateness_job(spark, sf001), sf001,
                       jobs.EVENT_WINDOW_LATENESS_SQL) > 0


def test_lateness_stream_equals_table(spark, sf001, landing):
    from emberflow.operators.lateness import window_results
    from emberflow.streaming import lateness as stream_lateness

    def build(s, o, c):
        stream_lateness.run_lateness(jobs.line_readings(s), os.path.join(o, "t"), os.path.join(o, "state"), c)
    out = _stream_twice(spark, landing, build)
    emitted = spark.read.parquet(os.path.join(out, "t")).select(*stream_lateness.OUTPUT_COLUMNS)
    got = emitted.unionByName(stream_lateness.flush_open_windows(spark, os.path.join(out, "state")))
    want = window_results(_valid(spark, sf001))
    _same(got, want)


def _split_files(folder, name, order, pieces):
    """``name`` cut into ``pieces`` ordered files; returns the Arrow tables in order."""
    import numpy as np
    t = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    t = t.sort_by(order) if order else t
    bounds = np.linspace(0, t.num_rows, pieces + 1).astype(int)
    return [(str(i), t.slice(a, b - a)) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]


def _twice(spark, parts, name, build):
    """Stream the first half of ``parts``, stop, add the rest, resume from the checkpoint."""
    run = tempfile.mkdtemp(prefix="cuts-")
    src = os.path.join(run, "src")
    half = len(parts) // 2
    _land(src, parts[:half])
    build(stream_folder(spark, src, name, max_files_per_trigger=1), os.path.join(run, "out"),
          os.path.join(run, "ckpt"))
    for i, (_, part) in enumerate(parts[half:], start=half):
        path = os.path.join(src, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    build(stream_folder(spark, src, name, max_files_per_trigger=2), os.path.join(run, "out"),
          os.path.join(run, "ckpt"))
    return os.path.join(run, "out")


def test_arrival_windows_across_cuts(spark, sf001, landing):
    from emberflow.sources.lines import with_parse

    def build(s, o, c):
        parsed = with_parse(s).where(F.col("reason").isNull()).select("id", "temperature", "landed_at")
        jobs.processing_window_avg(parsed, o, c)
    out = _stream_twice(spark, landing, build)
    got = jobs.window_averages(spark, out)
    _same(got, jobs.processing_window_avg_job(spark, sf001))
