"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on.  UTC keeps epoch seconds and
# timestamps in step; AQE coalesces small shuffles and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the package's runtime settings that may change after start-up."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, landed tables and lineage cuts all live below it, so
    that every executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        # One machine runs everything, so a folder of its own will do.
        root = tempfile.mkdtemp(prefix="emberflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the checkpoint root; ``unique`` adds a fresh run id."""
    pieces = [checkpoint_root(spark), "emberflow", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def job_path(spark: SparkSession, job: str, run: str | None = None) -> str:
    """Where a stream job keeps its checkpoint, state and output.

    Calls with the same ``run`` name share the folder, so a job that has
    stopped goes on where it was.  Without a name each call starts afresh.
    """
    return work_path(spark, job, run) if run else work_path(spark, job, unique=True)


_scratch: list[tuple[SparkSession, str]] = []


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new folder below the checkpoint root for tables that only this run reads."""
    path = work_path(spark, *parts, unique=True)
    _scratch.append((spark, path))
    return path


@atexit.register
def drop_scratch() -> None:
    """Remove the folders that :func:`scratch_path` has given out.

    Runs when the program ends.  Long-running programs may call it once they
    have read or written the results of their jobs.
    """
    while _scratch:
        spark, path = _scratch.pop()
        if spark.sparkContext._jsc is None:  # the session has ended
            continue
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable by Python workers.

    Operators that run Python on executors pickle the functions and classes they call.  When the
    package is installed on the cluster they travel by reference; otherwise
    the package is registered to be pickled by value, so workers need no
    import path to it.
    """
    import importlib.util
    import sys
    import sysconfig

    from pyspark import cloudpickle

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = sys.modules[__name__.split(".")[0]]
    spec = importlib.util.find_spec(package.__name__)
    installed = spec is not None and spec.origin is not None and spec.origin.startswith(
        sysconfig.get_paths()["purelib"])
    if not installed:
        cloudpickle.register_pickle_by_value(package)
    _SHIPPED.add(app)


def materialize(df, name: str):
    """Cut ``df``'s lineage: write it once as a table in the shared folder and read it back.

    Unlike an RDD checkpoint, which computes the plan a second time to save
    it, the plan runs once; the table is columnar and can be pruned by the
    readers that follow.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "materialized", name)
    df.write.parquet(path)
    return spark.read.parquet(path)
