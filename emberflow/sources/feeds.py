"""The three reading feeds as one: the landed readings, the gateways' lines and the topic's records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.operators.routing import union_all
from emberflow.sources import kafka
from emberflow.sources.lines import with_parse
from emberflow.sources.tables import complete_readings

FEEDS = ("readings", "lines", "messages")  # in the order that readings of the same arrival time have
MERGED = "feed int, partition int, source_seq long, arrived long, id string, timestamp long, temperature double"


def feed_name(feed: Column | str) -> Column:
    """The name of the feed at a position in ``FEEDS``."""
    return F.element_at(F.array(*map(F.lit, FEEDS)), (F.col(feed) if isinstance(feed, str) else feed) + 1)


def merged_feeds(readings: DataFrame, lines: DataFrame, records: DataFrame, topic: str = kafka.READINGS_TOPIC) -> DataFrame:
    """The usable readings of all feeds, tables or streams, in the columns of ``MERGED``.

    ``feed`` is the position in ``FEEDS``, ``arrived`` the arrival in microseconds.
    """
    def typed(rows: DataFrame, partition, seq: str, arrived: str) -> DataFrame:
        return rows.select(partition.cast("int").alias("partition"), F.col(seq).alias("source_seq"),
                           F.unix_micros(arrived).alias("arrived"), "id", "timestamp", "temperature")

    none = F.lit(None)
    sent = records.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("sent_at"), kafka.decoded_value("value").alias("value"))
    valid = F.col("reason").isNull()
    return union_all(typed(complete_readings(readings), none, "seq", "arrival_time"),
                     typed(with_parse(lines).where(valid), none, "line_id", "landed_at"),
                     typed(with_parse(sent).where(valid), F.col("partition"), "offset", "sent_at"),
                     source="feed").select(*[c.split()[0] for c in MERGED.split(", ")])
