"""Results must not depend on input order, partition counts or Arrow batch sizes."""

from pyspark.sql import functions as F

from emberflow.operators import running
from emberflow.operators.lateness import window_results
from emberflow.operators.scan import BUCKET, plan_buckets
from emberflow.sources.lines import parse_lines
from emberflow.sources.tables import complete_readings, read_table, readings
from tests.compare import rows_of_spark


def _rows(df):
    return rows_of_spark(df)[0]


def test_order_and_partitions_do_not_matter(spark, sf001):
    base = complete_readings(readings(spark, sf001)).select("seq", "id", "timestamp", "temperature")
    want = {name: _rows(fn(base)) for name, fn in [
        ("hottest", running.hottest_so_far), ("alerts", running.jump_alerts), ("windows", window_results)]}
    shuffled = base.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(13)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(running.hottest_so_far(shuffled)) == want["hottest"]
        assert _rows(running.jump_alerts(shuffled)) == want["alerts"]
        assert _rows(window_results(shuffled)) == want["windows"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _single_partition_children(df):
    """Operator names directly below every single-partition exchange of ``df``'s physical plan."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    children = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for below in lines[i + 1:]:
                if len(below) - len(below.lstrip(" :+-")) > depth:
                    children.append(below.lstrip(" :+-").split(" ")[0])
                    break
    return children


def test_no_plan_gathers_all_rows_in_one_partition(spark, sf001):
    """Only the small per-bucket summaries may meet in one partition, never the readings."""
    base = complete_readings(readings(spark, sf001)).select("seq", "id", "timestamp", "temperature")
    plans = [running.number_by_key(base.select("seq", "id"), (), "n"), running.watermark_before(base),
             running.hottest_so_far(base), running.jump_alerts(base)]
    for df in plans:
        for child in _single_partition_children(df):
            assert "Aggregate" in child, child


def test_one_stray_position_leaves_the_ranges_even(spark):
    rows = spark.range(100_000).union(spark.sql("SELECT 9000000000000000000L")).withColumnRenamed("id", "seq")
    ranges = plan_buckets(rows, rows_per_bucket=5_000)
    sizes = [r["count"] for r in ranges.tag(rows, "seq").groupBy(BUCKET).count().collect()]
    assert len(sizes) >= 20 and max(sizes) < 2 * sum(sizes) / len(sizes)
    numbered = running.number_by_key(rows, (), "n", bucketing=ranges)
    assert numbered.where("n != least(seq, 100000) + 1").count() == 0


def test_history_shuffles_all_readings_once(spark, sf001):
    """The second exchange gets only the last rows of each range."""
    base = complete_readings(readings(spark, sf001)).select("seq", "id", "temperature")
    scanned = running.recent_history(base, limit=10)
    plan = scanned._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [at for at, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in plan[at] for at in shuffles) == 1
    for at in shuffles:
        assert any(name in plan[at] + plan[at + 1] for name in ("REPARTITION_BY_COL", "WindowGroupLimit", "Aggregate"))
