import pytest
from pyspark.sql import functions as F

from emberflow.plans import ingest, words
from emberflow.sources.lines import parse_lines
from emberflow.sources.tables import read_table
from tests.compare import duck


def test_parse_edge_cases(spark):
    # Made-up gateway lines for the test, malformed on purpose.
    lines = [
        (1, "k,5,1.5,extra"), (2, "k,5"), (3, "k,x,1.5"), (4, "k,5.5,1.5"), (5, ""), (6, ",,"),
        (7, "k,+5, 2.5 "), (8, "k, 5,2.5"), (9, "k,5,NaN"), (10, "k,5,-Infinity"), (11, "k,5,1e3,"),
        (12, "k,99999999999999999999,1"), (13, "k,5,err"), (14, "K ,7,20"), (15, "k;5;1"),
        (16, "k,5,+.5E-1"), (17, "k,5,inf"), (18, "k,5,"),
    ]
    df = spark.createDataFrame([(i, "f", v) for i, v in lines], "line_id long, file_name string, value string")
    valid, rejected = parse_lines(df)
    got = {r.seq: (r.id, r.timestamp, r.temperature) for r in valid.collect()}
    reasons = {r.line_id: r.reason for r in rejected.collect()}
    assert got[1] == ("k", 5, 1.5) and got[7] == ("k", 5, 2.5) and got[11] == ("k", 5, 1000.0)
    assert got[14] == ("K ", 7, 20.0) and got[16] == ("k", 5, 0.05)
    assert got[9][2] != got[9][2] and got[10][2] == float("-inf")
    assert reasons == {2: "fields", 3: "timestamp", 4: "timestamp", 5: "fields", 6: "fields",
                       8: "timestamp", 12: "timestamp", 13: "temperature", 15: "fields",
                       17: "temperature", 18: "fields"}


def test_quarantine_and_valid_cover_input(spark, sf001):
    from emberflow.sources.tables import read_table
    lines = read_table(spark, sf001, "sensor_lines")
    valid, rejected = parse_lines(lines)
    assert valid.count() + rejected.count() == lines.count()


def test_line_basics_single_scan(spark, sf001):
    out = ingest.line_basics_job(spark, sf001)
    counts = {r.output: r["count"] for r in out.groupBy("output").count().collect()}
    con = duck(sf001)
    n_lines = con.execute("SELECT count(*) FROM sensor_lines").fetchone()[0]
    n_prefix = con.execute("SELECT count(*) FROM sensor_lines WHERE starts_with(value, 'sensor_3')").fetchone()[0]
    assert counts["length"] == n_lines and counts["prefix"] == n_prefix
    plan = ingest.line_basics(spark.read.parquet(f"{sf001}/sensor_lines.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_routing_labels(spark, sf001):
    out = ingest.high_low_routing_job(spark, sf001)
    bad = out.where(((F.col("label") == "hight") & ~(F.col("temperature") > 20))
                    | ((F.col("label") == "low") & (F.col("temperature") > 20) & ~F.isnan("temperature")))
    assert bad.count() == 0
    assert out.count() == ingest.sensor_file_load(spark, sf001).count()


def test_frequent_words_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in words.word_count_batch_job(spark, sf001).collect()}
    n = sum(exact.values())
    approx = {r.word: r.count_estimate for r in words.frequent_words_approx(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in approx
    for w, est in approx.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.0002 * n


def test_frequent_words_bounds_when_summaries_prune(spark, sf001):
    """Few counters (error 1%) force the per-partition summaries to prune; bounds must hold."""
    from emberflow.operators.words import frequent_words, word_counts
    text = read_table(spark, sf001, "feed_text").repartition(6)
    exact = {r.word: r["count"] for r in word_counts(text).collect()}
    n = sum(exact.values())
    approx = {r.word: r.count_estimate for r in frequent_words(text, support=0.05, error=0.01).collect()}
    assert len(exact) > 101
    for w, c in exact.items():
        if c >= 0.05 * n:
            assert w in approx
    for w, est in approx.items():
        assert exact[w] >= 0.03 * n
        assert exact[w] - 0.01 * n <= est <= exact[w]
