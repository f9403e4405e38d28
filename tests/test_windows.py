import pytest

from emberflow.plans import lateness as late_jobs
from emberflow.plans import windows as win_jobs
from tests.compare import assert_same

CASES = [
    (win_jobs.event_window_hottest, win_jobs.EVENT_WINDOW_HOTTEST_SQL),
    (win_jobs.event_window_hottest_offset, win_jobs.EVENT_WINDOW_HOTTEST_OFFSET_SQL),
    (win_jobs.event_window_average, win_jobs.EVENT_WINDOW_AVERAGE_SQL),
    (win_jobs.hourly_sensor_stats, win_jobs.HOURLY_SENSOR_STATS_SQL),
    (win_jobs.fleet_window_hottest, win_jobs.FLEET_WINDOW_HOTTEST_SQL),
    (win_jobs.processing_window_average, win_jobs.PROCESSING_WINDOW_AVERAGE_SQL),
    (win_jobs.processing_window_count, win_jobs.PROCESSING_WINDOW_COUNT_SQL),
    (win_jobs.processing_window_max, win_jobs.PROCESSING_WINDOW_MAX_SQL),
    (win_jobs.processing_window_hottest, win_jobs.PROCESSING_WINDOW_HOTTEST_SQL),
    (late_jobs.watermark_trace, late_jobs.WATERMARK_TRACE_SQL),
    (late_jobs.lateness_classification, late_jobs.LATENESS_CLASSIFICATION_SQL),
    (late_jobs.late_readings, late_jobs.LATE_READINGS_SQL),
    (late_jobs.late_readings_by_sensor, late_jobs.LATE_READINGS_BY_SENSOR_SQL),
    (late_jobs.event_window_results, late_jobs.EVENT_WINDOW_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_window_jobs_match_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[-2:], ids=[c[0].__name__ for c in CASES[-2:]])
def test_lateness_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_lateness_trace_by_hand(spark):
    """10 s windows, 2 s bound, 60 s lateness over a small out-of-order feed."""
    from emberflow.operators.lateness import window_results
    # Made-up readings for the test, out of order on purpose.
    rows = [
        (1, "a", 100, 20.0), (2, "a", 103, 30.0), (3, "b", 104, 5.0), (4, "a", 107, 30.0),
        (5, "a", 111, 19.5), (6, "a", 109, 25.0), (7, "b", 112, 16.0), (8, "a", 105, 31.0),
        (9, "a", 106, 10.0), (10, "b", 171, 16.0), (11, "a", 108, 12.0), (12, "b", 172, 4.0),
        (13, "a", 102, 99.0),
    ]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    got = sorted((r.kind, r.id, r.window_start, r.timestamp, r.temperature, r.emitted_after)
                 for r in window_results(df).collect())
    want = sorted([
        ("on_time", "a", 100, 103, 30.0, 7), ("on_time", "b", 100, 104, 5.0, 7),
        ("refire", "a", 100, 105, 31.0, 8), ("refire", "a", 100, 105, 31.0, 9),
        ("refire", "a", 100, 105, 31.0, 11),
        ("on_time", "a", 110, 111, 19.5, 10), ("on_time", "b", 110, 112, 16.0, 10),
        ("on_time", "b", 170, 171, 16.0, None),
        ("late", "a", 100, 102, 99.0, 13),
    ], key=lambda t: tuple((x is None, x) for x in t))
    assert sorted(got, key=lambda t: tuple((x is None, x) for x in t)) == want
