"""Device and tuning reports against their SQL, and their rules on rows at the limits."""

import math

import pytest

from emberflow.plans import monitoring
from emberflow.streaming import unusual
from tests.compare import assert_same

CASES = [
    (monitoring.sensor_gap_report, monitoring.SENSOR_GAP_REPORT_SQL),
    (monitoring.lateness_settings_report, monitoring.LATENESS_SETTINGS_SQL),
    (unusual.unusual_reading_alert_job, unusual.UNUSUAL_READING_ALERT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) > 0


def test_silence_of_exactly_the_period_is_none(spark):
    rows = spark.sql("""SELECT id, timestampadd(SECOND, t, timestamp'2024-03-04 10:00:00') AS arrival_time FROM VALUES
                        ('a', 0), ('a', 60), ('a', 60), ('a', 121), ('b', 0), ('c', 61), ('d', 62) AS v(id, t)""")
    got = {(r.id, r.silent_until is None, r.silent_seconds, r.usual_seconds) for r in monitoring.silences(rows, 60).collect()}
    assert got == {("a", False, 61.0, 60.5), ("b", True, 121.0, None)}


def test_settings_on_copies_ties_and_undefined_values(spark):
    # Made-up readings: null ids, copies, NaN, equal temperatures and timestamps that run backwards.
    rows = [(i, [None, "a", "b"][i % 3], i - [0, 0, 15, 0, 40][i % 5], [1.0, 2.0, i / 9, 2.0, math.nan][i % 7 % 5]) for i in range(80)]
    rows += rows[::3]
    got = monitoring.compare_settings(spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double"),
                                      (0, 20), (0, 30)).collect()
    hottest = lambda kept: max(kept, key=lambda r: (math.isnan(r[3]), 0 if math.isnan(r[3]) else r[3], -r[0]))[0]
    for bound, lateness, *counts in got:
        kinds, windows = {"on_time": 0, "refire": 0, "late": 0}, {}
        for row in rows:
            seq, sensor, at, _ = row
            ahead = max((r[2] for r in rows if r[0] < seq), default=-math.inf) - bound - (at // 10 * 10 + 10)
            kind = "on_time" if ahead < 0 else "refire" if ahead < lateness else "late"
            kinds[kind] += 1
            windows.setdefault((sensor, at // 10), []).append((kind, row))
        kept = [([r for kind, r in own if kind != "late"], [r for _, r in own]) for own in windows.values()]
        assert counts == [*kinds.values(), sum(not k for k, _ in kept), sum(bool(k) and hottest(k) != hottest(a) for k, a in kept)]
    assert len(got) == 4 and any(r.wrong_windows for r in got) and any(r.missing_windows for r in got)


def test_more_settings_keep_no_more_readings_for_a_window(spark, capsys):
    rows = spark.createDataFrame([(1, "a", 0, 1.0)], "seq long, id string, timestamp long, temperature double")

    def hottest(latenesses):
        monitoring.compare_settings(rows, (0, 2), latenesses).explain()
        return capsys.readouterr().out.count("partial_max(struct(")

    assert hottest((0,)) == hottest((0, 60, 600)) == 1


def test_usual_range_ignores_copies_and_undefined_values(spark):
    # Made-up readings of one sensor: quartiles 1 and 3, so the range runs from -5 to 9.
    rows = [(i, "a", float(t)) for i, t in enumerate([1, 1, 2, 3, 4, math.nan, math.inf])] + [(4, "a", 4.0)] * 5
    ranges = unusual.usual_ranges(spark.createDataFrame(rows + [(9, "a", None)], "seq long, id string, temperature double"))
    assert [tuple(r) for r in ranges.collect()] == [("a", 1.0, 3.0, 5)]
    live = spark.createDataFrame([(1, "a", 0, -5.0), (2, "a", 0, -5.1), (3, "a", 0, 9.0), (4, "a", 0, 9.1), (5, "a", 0, math.nan),
                                  (6, "A", 0, 99.0)], "seq long, id string, timestamp long, temperature double")
    assert sorted(r.seq for r in unusual.unusual_readings(live, ranges).collect()) == [2, 4]
