import pytest
from pyspark.sql import functions as F

from emberflow.plans import upkeep
from emberflow.sources.tables import readings
from emberflow.streaming import expiry, windows
from tests.compare import assert_same

CASES = [
    (upkeep.quarantine_repair_job, upkeep.QUARANTINE_REPAIR_SQL),
    (upkeep.readings_archive_job, upkeep.READINGS_ARCHIVE_SQL),
    (upkeep.late_readings_replay, upkeep.LATE_READINGS_REPLAY_SQL),
    (expiry.sensor_state_expiry, expiry.SENSOR_STATE_EXPIRY_SQL),
    (windows.user_window_functions_job, windows.USER_WINDOW_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0
    assert_same(job(spark, odd), odd, sql)


def test_archive_takes_readings_in_any_runs(spark, sf0001, tmp_path):
    rows = readings(spark, sf0001)
    half = F.pmod("seq", F.lit(2)) == 0
    whole = sorted(map(str, upkeep.archive_readings(rows, f"{tmp_path}/once").collect()))
    for part in (rows.where(half), rows.where(~half), rows):
        manifest = upkeep.archive_readings(part, f"{tmp_path}/runs")
    assert sorted(map(str, manifest.collect())) == whole


def test_replaying_a_day_again_changes_nothing(spark, tmp_path):
    late = spark.createDataFrame([("a", 0, 10, 5, 3, 21.0, "2024-03-04 10:00:00")],
                                 "id string, window_start long, window_end long, seq long, timestamp long, "
                                 "temperature double, arrival_time string")
    for _ in range(2):
        upkeep.replay_late_day(late, f"{tmp_path}/days")
        assert spark.read.parquet(f"{tmp_path}/days").agg(F.sum("late_rows")).first()[0] == 1
