"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.session import ship_package


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def map_batches(frame: DataFrame, schema: str,
                function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``mapInArrow`` with this package's code available on the executors."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def input_mb(texts: DataFrame, column: str = "text") -> int:
    """Total size of a text column in MB, for choosing numbers of partitions."""
    total = texts.agg(F.sum(F.octet_length(column)).alias("n")).first()["n"]
    return int(total or 0) >> 20


def shuffle_width(spark: SparkSession, mb: int, mb_each: int) -> int:
    """Partitions for ``mb`` of data so that each holds about ``mb_each``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), mb // mb_each + 1)


def packed_texts(texts: DataFrame) -> DataFrame:
    """``doc_id, text`` with the texts compressed, for joins that must move them all."""

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [compress((text or "").encode()) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "packed"])

    return map_batches(texts, "doc_id long, packed binary", pack)


def unpacked(packed: pa.Array) -> pa.Array:
    """The bytes of compressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array([decompress(text) for text in packed.to_pylist()], pa.large_binary())
