from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberflow.plans import custom, running, windows
from emberflow.sources.lines import valid_readings
from emberflow.sources.tables import read_table
from tests.compare import rows_of_spark


def _same(a, b):
    got, _ = rows_of_spark(a)
    want, _ = rows_of_spark(b.select(*a.columns))
    assert got == want, (sum((got - want).values()), sum((want - got).values()))


def test_keyed_fold_reproduces_running_max(spark, sf001):
    _same(custom.keyed_fold_job(spark, sf001), running.max_so_far(spark, sf001))


def test_segmented_fold_equals_sequential_fold(spark, sf001):
    from emberflow.operators.custom import keyed_fold
    from emberflow.sources.tables import complete_readings, readings
    df = complete_readings(readings(spark, sf001)).select("seq", "id", "timestamp", "temperature")
    sequential = keyed_fold(df, ["id"], "seq", lambda: None, custom.running_reduce_step, custom.FOLD_OUT)
    segmented = keyed_fold(df, ["id"], "seq", lambda: None, custom.running_reduce_step, custom.FOLD_OUT,
                           combine=custom.max_state, rows_per_bucket=997)
    _same(segmented, sequential)


def test_window_aggregate_reproduces_mean(spark, sf001):
    got = custom.window_aggregate_udf(spark, sf001)
    want = windows.processing_window_average(spark, sf001)
    got_rows, _ = rows_of_spark(got, digits=9)
    want_rows, _ = rows_of_spark(want.select(*got.columns), digits=9)
    assert got_rows == want_rows


def test_window_apply_reproduces_count(spark, sf001):
    _same(custom.window_apply_udf(spark, sf001), windows.processing_window_count(spark, sf001))


def test_subtask_tags_and_setup_teardown(spark, sf001, tmp_path):
    from emberflow.operators.custom import partition_map
    out = custom.subtask_tag_job(spark, sf001)
    n = out.rdd.getNumPartitions()
    tags = out.agg(F.min("subtask"), F.max("subtask"), F.count("*")).first()
    assert tags[0] >= 0 and tags[1] < n
    assert tags[2] == valid_readings(read_table(spark, sf001, "sensor_lines")).count()

    marks = str(tmp_path)

    def setup(i):
        open(f"{marks}/setup-{i}", "w").close()
        return i

    def teardown(i):
        open(f"{marks}/teardown-{i}", "w").close()

    df = spark.range(0, 3, numPartitions=6)
    partition_map(df, lambda r, b, s: b, "id long", setup, teardown).collect()
    import os
    names = sorted(os.listdir(marks))
    assert [n for n in names if n.startswith("setup")] == [f"setup-{i}" for i in range(6)]
    assert [n for n in names if n.startswith("teardown")] == [f"teardown-{i}" for i in range(6)]


def test_split_fold_keeps_large_longs(spark):
    from emberflow.operators.custom import keyed_fold
    from pyspark.sql import types as T
    big = 1 << 60
    df = spark.createDataFrame([(big + i, "a") for i in range(40)], "seq long, id string")
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("before", T.LongType())])

    def step(state, row):
        assert isinstance(row["seq"], int)
        return row["seq"], [(row["seq"], state)]

    folds = [keyed_fold(df, ["id"], "seq", lambda: None, step, schema, **more)
             for more in ({}, {"combine": lambda a, b: a if b is None else b, "rows_per_bucket": 7})]
    want = [(big + i, big + i - 1 if i else None) for i in range(40)]
    assert all(sorted(map(tuple, fold.collect())) == want for fold in folds)


def test_window_functions_get_ordered_rows_in_many_tasks(spark):
    from pyspark import TaskContext

    from emberflow.operators.custom import window_apply
    rows = spark.range(400).select((F.col("id") % 100).alias("window"), (-F.col("id")).alias("seq"))
    found = window_apply(rows, ["window"], lambda key, part: [
        (*key, TaskContext.get().partitionId(), part["seq"].is_monotonic_increasing)],
        T.StructType.fromDDL("window long, task long, ordered boolean"), "seq").collect()
    assert len(found) == 100 and all(row.ordered for row in found)
    assert len({row.task for row in found}) > 1
