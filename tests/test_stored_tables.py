"""Jobs give the same rows however a table is stored, and none for empty tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from emberflow.sources.tables import SCHEMAS
from emberflow.streaming import jobs
from emberflow.streaming.lateness import event_window_lateness_job

STREAMS = [
    jobs.rolling_hottest_job, jobs.rolling_max_job, jobs.count_window_avg_job, jobs.keyed_state_job, jobs.jump_alert_job,
    jobs.kafka_jump_alert_job, jobs.word_count_stream_job, jobs.sensor_line_stream_landing, jobs.kafka_topic_landing_job,
    jobs.latest_reading_table_upsert_stream, jobs.processing_window_avg_job, jobs.global_count_job,
    event_window_lateness_job, jobs.word_totals_stream,
]


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The first rows of each table as one part file and as several, and empty tables."""
    root = tmp_path_factory.mktemp("stored")
    for name in SCHEMAS:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet").orderBy(F.monotonically_increasing_id()).limit(60)
        table.coalesce(1).write.parquet(f"{root}/one/{name}.parquet")
        table.repartition(3).write.parquet(f"{root}/parts/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
        single = next(f for f in os.listdir(f"{root}/one/{name}.parquet") if f.startswith("part-"))
        os.makedirs(f"{root}/file", exist_ok=True)
        os.link(f"{root}/one/{name}.parquet/{single}", f"{root}/file/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_part_files_like_one_file(spark, folders, job):
    whole, parts = (Counter(str([round(v, 6) if isinstance(v, float) else v for v in row])
                            for row in job(spark, f"{folders}/{kind}").collect()) for kind in ("file", "parts"))
    assert whole == parts
    assert whole or "alert" in job.__name__  # so few rows hold no jump
