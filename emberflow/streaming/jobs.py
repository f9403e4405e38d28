"""Stream jobs: continuous forms of the ingest, running, window and upsert jobs.

Every job reads its source as a stream with a fixed schema, keeps its state
in the stream checkpoint (state store or versioned carry tables below the
shared checkpoint folder) and resumes from it after a stop.  Each
``*_job(spark, folder)`` function runs the stream over everything available
(``availableNow``), waits for it and returns the resulting table.  Called
again with the same ``run`` name, it takes only what is new since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.running import number_by_key
from emberflow.plans import lateness as late_sql
from emberflow.plans import running as run_sql
from emberflow.plans.ingest import PARSED_LINES_SQL, SENSOR_FILE_LOAD_SQL
from emberflow.operators.upsert import latest_by_key
from emberflow.operators.words import tokens, word_counts
from emberflow.session import apply_recommended_conf, job_path
from emberflow.sinks.labelled import read_label
from emberflow.sources import kafka
from emberflow.sources.lines import with_parse
from emberflow.sources.tables import stream_table
from emberflow.streaming import running
from emberflow.streaming.batches import BATCH, read_output, state_before, write_batch, write_state
from emberflow.streaming.keyed import KeyedTable


# ---------------------------------------------------------------- sources

def line_readings(lines: DataFrame) -> DataFrame:
    """Valid readings of a (streaming) reading-line feed: ``seq, id, timestamp, temperature``."""
    parsed = with_parse(lines)
    return (parsed.where(F.col("reason").isNull())
            .select(F.col("line_id").alias("seq"), "id", "timestamp", "temperature"))


def lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "sensor_lines", max_files_per_trigger)


# ---------------------------------------------------------------- running

def _run_batches(stream: DataFrame, fn, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _running_job(spark: SparkSession, rows: DataFrame, name: str, rule: running.Rule, run: str | None) -> DataFrame:
    out = job_path(spark, name, run)
    running.run(rows, rule, f"{out}/table", f"{out}/state", f"{out}/checkpoint")
    return read_output(spark, f"{out}/table", rule.schema).drop(BATCH)


def _line_job(spark: SparkSession, folder: str, name: str, rule: running.Rule, run: str | None) -> DataFrame:
    apply_recommended_conf(spark)
    return _running_job(spark, line_readings(lines_stream(spark, folder)), name, rule, run)


def rolling_hottest_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """For every incoming reading, the whole hottest reading of its sensor so far."""
    return _line_job(spark, folder, "rolling_hottest", running.hottest(), run)


def rolling_max_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """For every incoming reading, its timestamp with its sensor's highest temperature so far."""
    return _line_job(spark, folder, "rolling_max", running.highest(), run)


def jump_alert_job(spark: SparkSession, folder: str, threshold: float = 10.0, run: str | None = None) -> DataFrame:
    """Alert when a sensor's temperature changes by more than ``threshold`` between readings."""
    return _line_job(spark, folder, "jump_alert", running.jump_alerts(threshold), run)


def count_window_avg_job(spark: SparkSession, folder: str, size: int = 2, run: str | None = None) -> DataFrame:
    """Average each sensor's readings in consecutive groups of ``size`` as they arrive."""
    return _line_job(spark, folder, "count_window_avg", running.pair_averages(size), run)


def keyed_state_job(spark: SparkSession, folder: str, limit: int = 10, run: str | None = None) -> DataFrame:
    """Per sensor: running count, recent entries and a one-entry map for every reading."""
    return _line_job(spark, folder, "keyed_state", running.keyed_state(limit), run)


def global_count_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Number all incoming readings across all sensors, surviving restarts."""
    return _line_job(spark, folder, "global_count", running.numbered(), run)


def word_count_stream_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running word count: for every token, its word's total so far."""
    apply_recommended_conf(spark)
    return _running_job(spark, tokens(stream_table(spark, folder, "feed_text")), "word_count_stream",
                        running.word_totals(), run)


def topic_jump_alerts(records: DataFrame, out: str, checkpoint: str, threshold: float = 10.0,
                      topic: str = kafka.READINGS_TOPIC) -> None:
    """Jump alerts of a topic's records, each taken once, in offset order per partition and sensor."""
    rule = running.jump_alerts(threshold, keys=("partition", "id"), order="offset")

    def alert(landed: DataFrame, batch_id: int) -> None:
        parsed = with_parse(landed).where(F.col("reason").isNull())
        running.advance(parsed.select("partition", "offset", "id", "timestamp", "temperature"), batch_id, rule,
                        f"{out}/alerts", f"{out}/state")

    land_topic(records, f"{out}/landed", checkpoint, topic, alert)


def kafka_jump_alert_job(spark: SparkSession, folder: str, threshold: float = 10.0, run: str | None = None) -> DataFrame:
    """Jump alerts consumed straight from the readings topic, in offset order per sensor."""
    apply_recommended_conf(spark)
    out = job_path(spark, "kafka_jump_alert", run)
    topic_jump_alerts(stream_table(spark, folder, "sensor_messages"), out, f"{out}/checkpoint", threshold)
    return read_output(spark, f"{out}/alerts", running.jump_alerts(threshold, ("partition", "id"), "offset").schema).drop(BATCH)


def topic_readings(records: DataFrame, topic: str = kafka.READINGS_TOPIC) -> DataFrame:
    """Parsed readings of a topic stream with ``partition, offset`` (copies still present)."""
    picked = records.where(F.col("topic") == topic).select(
        "partition", "offset", kafka.decoded_value("value").alias("value"))
    parsed = with_parse(picked)
    return parsed.where(F.col("reason").isNull()).select("partition", "offset", "id", "timestamp", "temperature")


# ---------------------------------------------------------------- foreachBatch jobs

def number_text_lines(lines: DataFrame, out: str, state: str, checkpoint: str) -> None:
    """Land a raw text-line stream as a numbered line table (``line_id, file_name, landed_at, value``).

    Lines of a batch are ordered by landing time, file and position in the
    file, numbered by a distributed prefix count and offset by the lines of
    all earlier batches (stored per batch id), so ``line_id`` rises across
    batches and a replay numbers identically.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        prev = state_before(spark, state, batch_id, "total long")
        base = prev.first()["total"] if prev is not None else 0
        placed = df.withColumn("_pos", F.monotonically_increasing_id())
        ordered = (placed.repartitionByRange("landed_at", "file_name", "_pos")
                   .sortWithinPartitions("landed_at", "file_name", "_pos")
                   .withColumn("_order", F.monotonically_increasing_id())).persist()
        try:
            numbered = number_by_key(ordered, (), "_n", order="_order")
            rows = numbered.select((F.col("_n") + F.lit(base)).cast("long").alias("line_id"),
                                   "file_name", "landed_at", "value")
            write_batch(rows, out, batch_id)
            total = base + ordered.count()
        finally:
            ordered.unpersist()
        write_state(spark.createDataFrame([(total,)], "total long"), state, batch_id)

    _run_batches(lines, batch, checkpoint)


def land_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse each batch of landed lines once; append readings and quarantine per batch."""
    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = with_parse(df)
        valid = F.col("reason").isNull()
        rows = parsed.select(
            "line_id", F.when(~valid, F.col("file_name")).alias("file_name"),
            F.when(~valid, F.col("value")).alias("value"), "reason", "id", "timestamp", "temperature",
            F.when(valid, F.lit("readings")).otherwise(F.lit("quarantine")).alias("output"))
        write_batch(rows, out, batch_id, partition_by=("output",))

    _run_batches(lines, batch, checkpoint)


def sensor_line_stream_landing(spark: SparkSession, folder: str, max_files_per_trigger: int = 1, run: str | None = None) -> DataFrame:
    """Continuous ingest of landing files: same readings and quarantine as the batch load."""
    apply_recommended_conf(spark)
    out = job_path(spark, "line_landing", run)
    land_lines(lines_stream(spark, folder, max_files_per_trigger), f"{out}/table", f"{out}/checkpoint")
    return (read_label(spark, f"{out}/table", "readings", "output",
                       "line_id long, id string, timestamp long, temperature double")
            .select(F.col("line_id").alias("seq"), "id", "timestamp", "temperature"))


LANDED_RECORDS = "partition int, offset long, timestamp timestamp, value string"


LANDED_OFFSETS = "partition int, block long, offsets binary"


def is_landed(offsets: Column, bit: Column) -> Column:
    """Whether a block's bitmap has the bit; no bitmap has none."""
    byte = F.conv(F.hex(F.substring(offsets, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))) != 0, F.lit(False))


def land_topic(records: DataFrame, out: str, checkpoint: str, topic: str = kafka.READINGS_TOPIC,
               publish: Callable[[DataFrame, int], None] | None = None, buckets: int = 64) -> None:
    """Land each record of ``topic`` once, decoded, with partition and offset.

    Which offsets have landed is kept beside ``out`` as bitmaps, one bit for
    each offset in blocks of 32,768.  A batch reads only the blocks that it
    has offsets in, so it knows redelivered copies without reading landed
    records, and a record that arrives late is landed like any other.
    ``buckets`` spreads the blocks over files: take one for every 100 million
    records.  ``publish`` gets each batch as it was landed, with its id, to
    use it elsewhere.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        picked = df.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"]).select(
            "partition", "offset", "timestamp", "value", F.expr("bitmap_bucket_number(offset)").alias("block"),
            F.expr("bitmap_bit_position(offset)").alias("bit")).persist()

        def land(landed: DataFrame) -> DataFrame:
            fresh = picked.join(landed, ["partition", "block"], "left").where(~is_landed(F.col("offsets"), F.col("bit")))
            write_batch(fresh.select("partition", "offset", "timestamp", kafka.decoded_value("value").alias("value")),
                        out, batch_id)
            own = picked.groupBy("partition", "block").agg(F.expr("bitmap_construct_agg(bit)").alias("offsets"))
            return landed.union(own).groupBy("partition", "block").agg(F.expr("bitmap_or_agg(offsets)").alias("offsets"))

        KeyedTable(spark, f"{out}_offsets", LANDED_OFFSETS, ("partition", "block"), buckets).update(picked, batch_id, land)
        picked.unpersist()
        if publish is not None:
            publish(read_output(spark, out, LANDED_RECORDS).where(F.col(BATCH) == batch_id).drop(BATCH), batch_id)

    _run_batches(records, batch, checkpoint)


def relay_topic(records: DataFrame, ledger: str, checkpoint: str, write: Callable[[DataFrame], None] | None = None,
                topic: str = kafka.READINGS_TOPIC) -> None:
    """Relay each record of a topic once, as text without a key.

    The ledger holds what each batch has relayed, so redelivered copies and
    replayed batches add nothing to it.  ``write`` gets a batch's new records
    with the columns of Spark's topic writer; a batch that fails after
    writing is written again, which an idempotent writer must absorb.
    """
    publish = None if write is None else lambda landed, _: write(landed.select(F.encode("value", "UTF-8").alias("value")))
    land_topic(records, ledger, checkpoint, topic, publish)


def kafka_topic_relay_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The records relayed from the readings topic, with the batch that wrote each."""
    apply_recommended_conf(spark)
    out = job_path(spark, "topic_relay", run)
    relay_topic(stream_table(spark, folder, "sensor_messages"), f"{out}/ledger", f"{out}/checkpoint")
    return read_output(spark, f"{out}/ledger", LANDED_RECORDS).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.encode("value", "UTF-8").alias("value"), BATCH)


def kafka_topic_landing_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Consume the readings topic and land each record once, as decoded text."""
    apply_recommended_conf(spark)
    out = job_path(spark, "topic_landing", run)
    land_topic(stream_table(spark, folder, "sensor_messages"), f"{out}/table", f"{out}/checkpoint")
    return read_output(spark, f"{out}/table", LANDED_RECORDS).select("partition", "offset", "timestamp", "value")


LATEST_READINGS = "id string, seq long, timestamp long, temperature double, arrival_time timestamp"


def latest_reading_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table kept by :func:`upsert_latest_stream`."""
    return KeyedTable(spark, path, LATEST_READINGS, ("id",))


def upsert_latest_stream(readings: DataFrame, out: str, checkpoint: str) -> None:
    """After every batch, merge each sensor's latest reading (highest seq) into a keyed table."""
    def batch(df: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(df, ("id",), "seq").persist()
        latest_reading_table(df.sparkSession, out).update(
            latest, batch_id, lambda rows: latest_by_key(rows.unionByName(latest), ("id",), "seq"))
        latest.unpersist()

    _run_batches(readings, batch, checkpoint)


def upsert_topic_to_sql(records: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                       topic: str = kafka.READINGS_TOPIC, nan_as_null: bool = False) -> None:
    """Keep a SQL table ``(id, temp)`` current from a topic stream, one merge per batch.

    Each batch's valid readings are reduced to the highest offset per id (an
    id stays in one partition) and merged in one transaction; the version
    table keyed by offset makes replays and reordered batches harmless.
    """
    from emberflow.sinks import jdbc

    def batch(df: DataFrame, batch_id: int) -> None:
        readings = topic_readings(df, topic)
        latest = latest_by_key(readings.select("id", "offset", "temperature"), ("id",), "offset",
                               ("offset", "temperature"))
        jdbc.upsert_latest(df.sparkSession, latest.select("id", F.col("temperature").alias("temp"), "offset"),
                           url, table, properties, value="temp", order="offset", nan_as_null=nan_as_null)

    _run_batches(records, batch, checkpoint)


def latest_reading_table_upsert_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """A table of the latest landed reading per sensor, merged after every stream batch."""
    apply_recommended_conf(spark)
    out = job_path(spark, "latest_reading_table", run)
    stream = stream_table(spark, folder, "sensor_readings")
    complete = stream.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    upsert_latest_stream(complete, f"{out}/table", f"{out}/checkpoint")
    return latest_reading_table(spark, f"{out}/table").read()


def word_total_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table kept by :func:`word_totals`."""
    return KeyedTable(spark, path, "word string, count long", ("word",))


def word_totals(text: DataFrame, out: str, checkpoint: str) -> None:
    """Keep a table of totals per word, to which every batch adds its counts."""
    def batch(df: DataFrame, batch_id: int) -> None:
        counts = word_counts(df).persist()
        word_total_table(df.sparkSession, out).update(
            counts, batch_id, lambda rows: rows.union(counts).groupBy("word").agg(F.sum("count").alias("count")))
        counts.unpersist()

    _run_batches(text, batch, checkpoint)


def word_totals_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Current per-word totals, updated from the text stream after every batch."""
    apply_recommended_conf(spark)
    out = job_path(spark, "word_totals", run)
    word_totals(stream_table(spark, folder, "feed_text"), f"{out}/table", f"{out}/checkpoint")
    return word_total_table(spark, f"{out}/table").read()


WINDOW_SUMS = "id string, window_start timestamp, window_end timestamp, readings long, total double"


def processing_window_avg(readings: DataFrame, out: str, checkpoint: str,
                          duration: str = "5 seconds", time_col: str = "landed_at") -> None:
    """Per sensor and processing-time window, append each batch's count and sum of readings.

    Counts and sums add up over batches (:func:`window_averages`), so no window
    has to be kept open and a file that lands late is never dropped.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        sums = (df.groupBy("id", F.window(time_col, duration).alias("w"))
                .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total")))
        write_batch(sums.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                "readings", "total"), out, batch_id)

    _run_batches(readings, batch, checkpoint)


def window_averages(spark: SparkSession, out: str) -> DataFrame:
    """The windows that :func:`processing_window_avg` has summed up so far."""
    return (read_output(spark, out, WINDOW_SUMS).groupBy("id", "window_start", "window_end")
            .agg(F.sum("readings").alias("readings"), (F.sum("total") / F.sum("readings")).alias("avg_temperature")))


def processing_window_avg_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Mean temperature per sensor per five-second window of landing time, from the line stream."""
    apply_recommended_conf(spark)
    out = job_path(spark, "processing_window_avg", run)
    lines = lines_stream(spark, folder)
    parsed = with_parse(lines).where(F.col("reason").isNull()).select("id", "temperature", "landed_at")
    processing_window_avg(parsed, f"{out}/table", f"{out}/checkpoint")
    return window_averages(spark, f"{out}/table")


# ---------------------------------------------------------------- statements
# What the line-fed stream jobs return, as DuckDB statements over the landed
# tables: the table jobs' statements applied to the valid reading lines.

_LINES = f"({SENSOR_FILE_LOAD_SQL}) r"
ROLLING_HOTTEST_SQL = run_sql.over(run_sql.HOTTEST_SO_FAR_TEMPLATE, _LINES)
ROLLING_MAX_SQL = run_sql.over(run_sql.MAX_SO_FAR_TEMPLATE, _LINES)
JUMP_ALERT_STREAM_SQL = run_sql.over(run_sql.JUMP_ALERTS_TEMPLATE, _LINES)
COUNT_WINDOW_AVG_SQL = run_sql.over(run_sql.PAIR_AVERAGES_TEMPLATE, _LINES)
GLOBAL_COUNT_SQL = f"SELECT seq, id, row_number() OVER (ORDER BY seq) AS n FROM {_LINES}"
EVENT_WINDOW_LATENESS_SQL = late_sql.over(late_sql.EVENT_WINDOW_RESULTS_TEMPLATE, SENSOR_FILE_LOAD_SQL)
PROCESSING_WINDOW_AVG_SQL = f"""
SELECT id, to_timestamp(floor(epoch_us(landed_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(landed_at) / 5000000) * 5 + 5) AS window_end, count(*) AS readings,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temperature
FROM ({PARSED_LINES_SQL}) p JOIN sensor_lines USING (line_id) WHERE reason IS NULL GROUP BY ALL
"""
