"""Plain text files: one row per line, numbered in arrival order.

Gateways and operators deliver text files.  Order inside a file is the
line order, and files are taken by path; the line number ``seq`` is made
by a distributed sort on (file, block, position) followed by
``monotonically_increasing_id``, which rises with the sorted order.  The
numbers are unique and increasing, not contiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path``: ``seq, file_name, value``."""
    raw = (spark.read.text(path)
           .select("value", F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    ordered = raw.repartitionByRange("file_name", "_block", "_pos").sortWithinPartitions("file_name", "_block", "_pos")
    return ordered.select(F.monotonically_increasing_id().alias("seq"), "file_name", "value")


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of text files landing at ``path``.

    Columns ``file_name, landed_at, value``; ``landed_at`` is the file's
    modification time.  Number the lines in a landing step
    (:func:`emberflow.streaming.jobs.number_text_lines`) before ordered
    operators.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("landed_at"), "value"))
