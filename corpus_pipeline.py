"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode its documents.

Each stage takes what the one before it kept.  All but the last return the
columns of the documents table, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm import bpe, contamination, jaccard, lines, toxicity
from emberflow.llm.frames import documents
from emberflow.llm.language import fold
from emberflow.session import materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of 0.7 or more."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(3) != 1)
    return without(docs, toxicity.score_toxicity(docs, labels).where(F.col("score") >= 0.7))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long lines that at least five documents share, except from the last of them."""
    shorter = (lines.drop_repeated_lines(docs).where(F.col("n_dropped") > 0)
               .groupBy("doc_id").agg(F.first("kept").alias("kept")))
    return docs.join(shorter, "doc_id", "left").withColumns({
        "text": F.coalesce("kept", "text"),
        "n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.char_length("kept").cast("long")),
    }).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that is linked by similar sets of five-word shingles."""
    return without(docs, jaccard.similar_groups(docs).where(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark passages."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, contamination.find_contamination(docs, items).where(contamination.is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left, and the text they decode to."""
    return bpe.encode(docs, bpe.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the written result of the one before it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
