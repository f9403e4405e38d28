from pyspark.sql import functions as F

from emberflow.functions.text import java_split, utf16_length


def test_java_split_rules(spark):
    # Made-up lines for the test: doubled, leading and trailing separators.
    rows = [("x  y ",), (" x",), ("",), ("   ",), ("a,b,,",), (",,",), (",a",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.t for r in df.select(java_split("v", " ").alias("t")).collect()]
    assert got[:4] == [["x", "", "y"], ["", "x"], [""], []]
    commas = [r.t for r in df.select(java_split("v", ",").alias("t")).collect()]
    assert commas[4:] == [["a", "b"], [], ["", "a"]]


def test_utf16_length(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("",), ("e\u0301",), ("tab\there",)], "v string")
    assert [r.n for r in df.select(utf16_length("v").alias("n")).collect()] == [3, 0, 2, 8]
    assert df.select(utf16_length(F.col("v"))).schema.fields[0].dataType.simpleString() == "int"
