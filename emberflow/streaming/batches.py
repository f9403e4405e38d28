"""Idempotent micro-batch outputs and carried state for ``foreachBatch`` jobs.

A ``foreachBatch`` function may run again for the same batch id after a
failure.  Outputs are therefore written per batch into a ``batch_id``
partition with dynamic overwrite, so a replay replaces exactly what the
first attempt wrote, and state carried from batch to batch is stored as one
version per batch id.  Batch ``k`` reads the newest version below ``k``, so
a replay of ``k`` sees the same carry as the first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing an earlier attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, BATCH).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this program has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batches written to ``path`` (with ``batch_id``), or None before the first."""
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} long")
    return reader.parquet(path)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written to ``path`` with ``batch_id``; no rows before the first."""
    batches = read_batches(spark, path, schema)
    return spark.createDataFrame([], f"{schema}, {BATCH} long") if batches is None else batches


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The batch ids of the state versions below ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return [int(name.partition("=")[2]) for name in names if name.startswith(f"{BATCH}=")]


def state_before(spark: SparkSession, path: str, batch_id: int, schema: str | StructType) -> DataFrame | None:
    """The newest state version written by a batch before ``batch_id``."""
    older = [version for version in _versions(spark, path) if version < batch_id]
    return spark.read.schema(schema).parquet(f"{path}/{BATCH}={max(older)}") if older else None


_written: dict[str, list[int]] = {}


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the state after batch ``batch_id`` and drop versions that no replay can need.

    A replay needs the version before the last one.  Only versions that this
    run has written are dropped.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    own = _written.setdefault(path, [])
    own.append(batch_id)
    old = {version for version in own if version < batch_id - 1}
    for version in old:
        remove(df.sparkSession, f"{path}/{BATCH}={version}")
    _written[path] = [version for version in own if version not in old]

