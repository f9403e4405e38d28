import time
from concurrent.futures import ThreadPoolExecutor
from emberflow.sinks import jdbc
from emberflow.sources.tables import read_table

URL = "jdbc:derby:memory:emberflow_tests;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _table(spark):
    return jdbc.read_table(spark, URL, "sensor", PROPS).select("id", "temp")


class _RecordingClient:
    """A made-up store client: each request is appended as JSON lines to a file of its own."""

    def __init__(self, folder):
        import uuid
        self.path = f"{folder}/{uuid.uuid4().hex}.jsonl"
        self.pending = []

    def pipeline(self, transaction=False):
        return self

    def hset(self, h, f, v):
        self.pending.append(["hset", h, f, v])

    def execute(self):
        self._flush(self.pending)
        self.pending = []

    def bulk(self, actions):
        self._flush([["index", a["_index"], a["_id"], a["_source"]] for a in actions])

    def _flush(self, ops):
        import json
        with open(self.path, "a") as fh:
            for op in ops:
                fh.write(json.dumps(op) + "\n")


def _replay(folder):
    import json
    import os
    store = {}
    for name in sorted(os.listdir(folder)):
        for line in open(os.path.join(folder, name)):
            _, h, f, v = json.loads(line)
            store.setdefault(h, {})[f] = v
    return store


def test_double_text_forms(spark):
    from emberflow.functions.text import java_double_text
    df = spark.createDataFrame([(20.0,), (-3.5,), (-0.0,), (1e7,), (float("nan"),), (float("inf"),), (0.001,)],
                               "t double")
    got = [r.s for r in df.select(java_double_text("t").alias("s")).collect()]
    assert got == ["20.0", "-3.5", "-0.0", "1.0E7", "NaN", "Infinity", "0.001"]


def test_rerun_of_file_load_replaces_its_output(spark, tmp_path):
    from emberflow.plans.ingest import load_sensor_files
    out = str(tmp_path / "load")
    # Made-up gateway lines for the test: one bad line in the first run only.
    first = spark.createDataFrame([(1, "f", None, "s,1,2.0"), (2, "f", None, "s,x,2.0")],
                                  "line_id long, file_name string, landed_at timestamp, value string")
    second = spark.createDataFrame([(1, "f", None, "s,1,2.0"), (2, "f", None, "s,2,3.0")],
                                   "line_id long, file_name string, landed_at timestamp, value string")
    load_sensor_files(spark, first, out)
    load_sensor_files(spark, first, out)
    assert spark.read.parquet(out).count() == 2
    load_sensor_files(spark, second, out)
    landed = spark.read.parquet(out)
    assert landed.count() == 2
    assert landed.where("output = 'quarantine'").count() == 0


def test_upsert_statements_suit_databases_without_merge():
    statements = jdbc.merge_statements("sensor", "new", "versions", "r1", quote="`")
    assert [s.split()[0] for s in statements] == ["INSERT", "UPDATE", "UPDATE", "INSERT"]
    assert statements[1] == (
        "UPDATE versions SET `writer` = 'r1', `seq` = (SELECT s.`seq` FROM new s WHERE s.`id` = versions.`id`) "
        "WHERE EXISTS (SELECT 1 FROM new s WHERE s.`id` = versions.`id` AND (versions.`seq` IS NULL OR s.`seq` > versions.`seq`))")
    assert jdbc.dialect_of("jdbc:mysql://host/plant").quote == "`"


def _shared_table(spark, name):
    url = f"jdbc:derby:memory:{name};create=true"
    (spark.createDataFrame([("a", 0.0), ("kept", 1.0)], "id string, temp double").write.mode("overwrite")
     .option("createTableColumnTypes", "id VARCHAR(1024)").jdbc(url, "sensor", properties=PROPS))
    return url


def test_a_writer_that_waits_for_the_lock_does_not_bring_back_an_older_value(spark):
    url = _shared_table(spark, "emberflow_lock")
    rows = lambda seq: spark.createDataFrame([("a", float(seq), seq), ("new", float(seq), seq)], "id string, temp double, seq long")
    jdbc.upsert_latest(spark, rows(1), url, "sensor", PROPS)
    newer = jdbc._connection(spark, url, PROPS)
    jdbc._execute(newer, 'CREATE TABLE ahead ("id" VARCHAR(1024), "temp" DOUBLE, "seq" BIGINT)')
    jdbc._execute(newer, "INSERT INTO ahead VALUES ('a', 5, 5), ('new', 5, 5)")
    newer.setAutoCommit(False)
    statements = jdbc.merge_statements("sensor", "ahead", "sensor_versions", "ahead")
    for sql in statements[:2]:
        jdbc._execute(newer, sql)
    with ThreadPoolExecutor() as pool:
        older = pool.submit(jdbc.upsert_latest, spark, rows(4), url, "sensor", PROPS)
        time.sleep(3)
        assert not older.done()  # it waits for the rows that the newer writer has advanced
        for sql in statements[2:]:
            jdbc._execute(newer, sql)
        newer.commit()
        newer.close()
        older.result()
    got = {r.id: r.temp for r in jdbc.read_table(spark, url, "sensor", PROPS).collect()}
    assert got == {"a": 5.0, "new": 5.0, "kept": 1.0}


def test_concurrent_writers_leave_the_newest_value_of_every_key(spark):
    url = _shared_table(spark, "emberflow_race")
    parts = [[(f"s{i}", float(seq), seq) for i in range(20) if (i + seq) % 3] for seq in (3, 1, 4, 2, 6, 5)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda part: jdbc.upsert_latest(
            spark, spark.createDataFrame(part, "id string, temp double, seq long"), url, "sensor", PROPS), parts))
    got = {r.id: r.temp for r in jdbc.read_table(spark, url, "sensor", PROPS).collect()}
    assert got == {"a": 0.0, "kept": 1.0} | {f"s{i}": max(seq for seq in range(1, 7) if (i + seq) % 3) for i in range(20)}
