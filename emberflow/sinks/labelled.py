"""Several named outputs of one job, written in a single pass.

A job that routes rows to branches (high/low, valid/quarantine, window
results/late rows) tags each row with a label column and writes once,
partitioned by that label; each branch is then its own folder
``<path>/<label_col>=<label>`` and readers prune to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_labelled(df: DataFrame, path: str, label_col: str = "label", replace: str = "all") -> DataFrame:
    """Write ``df`` to Parquet at ``path`` with one folder per label.

    ``replace="all"`` replaces the whole previous output, so a rerun of a
    job leaves exactly its new result (a label absent from the rerun leaves
    no stale folder); ``replace="labels"`` replaces only the labels present
    in ``df`` and keeps the others.  Returns the written table, which may be
    empty.
    """
    if replace not in ("all", "labels"):
        raise ValueError("replace must be 'all' or 'labels'")
    mode = "dynamic" if replace == "labels" else "static"
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", mode)
       .partitionBy(label_col)
       .parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_label(spark: SparkSession, path: str, label: str, label_col: str = "label",
               schema: str | None = None) -> DataFrame:
    """Read one branch written by :func:`write_labelled` (the label column is dropped).

    With a ``schema`` of the branch's columns, an output without rows reads as empty.
    """
    reader = spark.read.schema(f"{schema}, {label_col} string") if schema else spark.read
    return reader.parquet(path).where(f"`{label_col}` = '{label}'").drop(label_col)
