import pytest

from emberflow.operators import running
from emberflow.operators.scan import plan_buckets
from emberflow.plans import running as jobs
from emberflow.sources.tables import complete_readings, readings
from tests.compare import assert_same

CASES = [
    (jobs.hottest_so_far, jobs.HOTTEST_SO_FAR_SQL),
    (jobs.max_so_far, jobs.MAX_SO_FAR_SQL),
    (jobs.reading_number_by_sensor, jobs.READING_NUMBER_BY_SENSOR_SQL),
    (jobs.recent_history_by_sensor, jobs.RECENT_HISTORY_BY_SENSOR_SQL),
    (jobs.global_arrival_number, jobs.GLOBAL_ARRIVAL_NUMBER_SQL),
    (jobs.jump_alerts, jobs.JUMP_ALERTS_SQL),
    (jobs.pair_averages, jobs.PAIR_AVERAGES_SQL),
    (jobs.jump_alert_counts_by_sensor_hour, jobs.JUMP_ALERT_COUNTS_BY_SENSOR_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_running_jobs_match_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_running_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _measured(spark, folder):
    return complete_readings(readings(spark, folder)).select("seq", "id", "timestamp", "temperature")


def test_many_buckets_equal_one_bucket(spark, sf001):
    """Splitting hot keys into seq ranges must not change any running result."""
    df = _measured(spark, sf001)
    small = plan_buckets(df, rows_per_bucket=997)
    assert len(small.bounds) > 10
    pairs = [
        (running.hottest_so_far(df), running.hottest_so_far(df, bucketing=small)),
        (running.max_so_far(df), running.max_so_far(df, bucketing=small)),
        (running.recent_history(df, limit=10), running.recent_history(df, limit=10, bucketing=small)),
        (running.jump_alerts(df), running.jump_alerts(df, bucketing=small)),
        (running.count_window_average(df), running.count_window_average(df, bucketing=small)),
        (running.number_by_key(df, ()), running.number_by_key(df, (), bucketing=small)),
        (running.watermark_before(df), running.watermark_before(df, bucketing=small)),
    ]
    for one, many in pairs:
        assert one.exceptAll(many).count() == 0
        assert many.exceptAll(one).count() == 0


def test_edge_case_readings(spark):
    # Made-up readings for the test: ties, exact thresholds and disorder.
    rows = [
        (1, "a", 100, 20.0), (2, "a", 103, 30.0), (3, "b", 104, 5.0), (4, "a", 107, 30.0),
        (5, "a", 111, 19.5), (6, "a", 109, 25.0), (7, "b", 112, 16.0), (8, "a", 105, 31.0),
        (9, "a", 106, 10.0), (10, "b", 171, 16.0), (11, "a", 108, 12.0), (12, "b", 172, 4.0),
        (13, "a", 102, 99.0),
    ]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    hot = {r.seq: (r.best_timestamp, r.best_temperature) for r in running.hottest_so_far(df).collect()}
    assert hot[4] == (103, 30.0) and hot[8] == (105, 31.0) and hot[13] == (102, 99.0)
    alerts = sorted(r.seq for r in running.jump_alerts(df).collect())
    assert alerts == [5, 7, 9, 12, 13]
    pairs = {(r.id, r.window_index): r.avg_temperature for r in running.count_window_average(df).collect()}
    assert pairs == {("a", 0): 25.0, ("a", 1): 24.75, ("a", 2): 28.0, ("a", 3): 11.0,
                     ("b", 0): 10.5, ("b", 1): 10.0}
    wm = {r.seq: r.watermark_before for r in running.watermark_before(df).collect()}
    assert wm[1] is None and wm[2] == 98 and wm[8] == 110 and wm[11] == 169 and wm[13] == 170


def test_nan_and_exact_threshold(spark):
    nan = float("nan")
    # Made-up readings for the test.
    rows = [(1, "x", 1, 10.0), (2, "x", 2, 20.0), (3, "x", 3, nan), (4, "x", 4, 50.0), (5, "x", 5, 5.0)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    assert sorted(r.seq for r in running.jump_alerts(df).collect()) == [5]
    maxes = {r.seq: r.max_temperature for r in running.max_so_far(df).collect()}
    assert maxes[2] == 20.0 and all(maxes[s] != maxes[s] for s in (3, 4, 5))
