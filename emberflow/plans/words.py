"""Word-count jobs over the operators' text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberflow.operators.words import frequent_words, word_counts
from emberflow.session import work_path
from emberflow.sources.tables import read_table


def word_count_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs in the text feed, written to a table."""
    out = work_path(spark, "word_counts", unique=True)
    word_counts(read_table(spark, folder, "feed_text")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM feed_text)
GROUP BY word
"""


_TOKENS = """
  SELECT line_id, generate_subscripts(f, 1) - 1 AS pos, unnest(f) AS word FROM (
    SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM feed_text)
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos::INT AS pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM ({_TOKENS})
"""


def frequent_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words (at least 0.1% of tokens) with approximate counts in bounded memory."""
    return frequent_words(read_table(spark, folder, "feed_text"), support=0.001, error=0.0002)
