"""Streaming jobs: each replays its table as a restartable stream and returns the final result.

Every job writes under a fresh folder of the shared checkpoint root (or a
caller-given ``target_dir``; running again with the same folder resumes from
the checkpoint and reprocesses nothing).  The returned DataFrame is the
sink's final content read back.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.common import exact_mean, exact_sum
from tidepool.functions.text import WHITESPACE, split_exact
from tidepool.operators.windows import tumbling_agg
from tidepool.plans.messages import END_MARKER, until_marker
from tidepool.sources.tables import read_folder, read_table, stream_table, table_schema
from tidepool.streaming import words
from tidepool.streaming.ingest import ingest_with_quarantine
from tidepool.streaming.runner import batch_folder_sink, drain, read_batches

def _messages(spark: SparkSession, data_dir: str, topics=None, max_files: int | None = None) -> DataFrame:
    return words.message_stream(spark, data_dir, table_schema(spark, data_dir, "messages"), topics,
                                max_files_per_trigger=max_files)


def _windowed(spark: SparkSession, data_dir: str, job: str, length: str, slide: str | None = None,
              separator: str = " ", topics=None, target_dir: str | None = None,
              transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    target_dir = target_dir or fresh_work_dir(spark, job)
    counts = words.windowed_word_counts(_messages(spark, data_dir, topics), length, slide, separator)
    words.run_to_batches(counts, target_dir, "update", transform)
    return words.window_counts_result(spark, target_dir)


def interval_word_count(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Word counts per 3-second interval of the line stream (socket-style source replayed from the table)."""
    return _windowed(spark, data_dir, "interval_word_count", "3 seconds", target_dir=target_dir)


def kafka_interval_word_count(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """3-second word counts over topic "lines"; offsets are tracked by the checkpoint.

    ``sources.kafka.read_kafka_records`` is the broker form of this input.
    """
    return _windowed(spark, data_dir, "kafka_interval_word_count", "3 seconds", topics=["lines"],
                     target_dir=target_dir)


def sliding_word_count(spark: SparkSession, data_dir: str, length: str = "6 seconds", slide: str = "6 seconds",
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       target_dir: str | None = None) -> DataFrame:
    """Sliding-window word counts; ``transform`` is applied to each batch's counts (identity by default)."""
    return _windowed(spark, data_dir, "sliding_word_count", length, slide, transform=transform,
                     target_dir=target_dir)


def tumbling_word_sum(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """5-second tumbling word counts, splitting at any single white-space character."""
    return _windowed(spark, data_dir, "tumbling_word_sum", "5 seconds", separator=WHITESPACE,
                     target_dir=target_dir)


def running_word_count(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Lifetime word totals in checkpointed state; every batch emits all totals."""
    target_dir = target_dir or fresh_work_dir(spark, "running_word_count")
    recs = _messages(spark, data_dir, max_files=max_files)
    totals = (recs.select(F.explode(split_exact(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    words.run_to_batches(totals, target_dir, "complete")
    return words.latest_per_key(spark, target_dir, ["word"], ["count"])


def graceful_stop_word_count(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                             stop_requested: Callable[[], bool] | None = None,
                             poll_s: float = 1.0) -> DataFrame:
    """3-second word counts that stop gracefully and resume from the checkpoint.

    Without ``stop_requested`` the run stops once all received input is
    processed.  With it, the query runs on a 3-second trigger until the
    callable returns true, then finishes the data already received and stops.
    """
    target_dir = target_dir or fresh_work_dir(spark, "graceful_stop_word_count")
    counts = words.windowed_word_counts(_messages(spark, data_dir), "3 seconds")
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", f"{target_dir}/_checkpoint")
              .foreachBatch(batch_folder_sink(f"{target_dir}/out")))
    if stop_requested is None:
        drain(writer)
    else:
        run_until_stop(writer, stop_requested, poll_s)
    return words.window_counts_result(spark, target_dir)


def run_until_stop(writer, stop_requested: Callable[[], bool], poll_s: float = 1.0) -> None:
    """Run on a 3-second trigger until ``stop_requested()``; then process what
    has been received and stop (the graceful stop)."""
    query = writer.trigger(processingTime="3 seconds").start()
    done = threading.Event()
    try:
        while not done.is_set() and query.isActive:
            if stop_requested():
                query.processAllAvailable()
                break
            time.sleep(poll_s)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def receiver_word_count(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                        marker: str = END_MARKER) -> DataFrame:
    """Word counts per 3 seconds of each feed's lines before its end marker.

    The receiver stores every line as it comes, since a marker can arrive after lines that
    follow it.  What counts is then the stored feed below its first marker.
    """
    target_dir = target_dir or fresh_work_dir(spark, "receiver_word_count")
    drain(_messages(spark, data_dir).writeStream.option("checkpointLocation", f"{target_dir}/_checkpoint_received")
          .foreachBatch(batch_folder_sink(f"{target_dir}/received")))
    received = read_batches(spark, f"{target_dir}/received").drop("batch_id")
    kept = until_marker(received, ["topic", "partition"], "offset", "value", marker)
    return words.windowed_word_counts(kept, "3 seconds").select("window_start", "window_end", "word", "count")


# -- sensor streams -----------------------------------------------------------------

def _readings(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "readings", table_schema(spark, data_dir, "readings"), max_files)


def readings_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Ingest raw readings into a clean table partitioned by UTC event date, plus a quarantine."""
    target_dir = target_dir or fresh_work_dir(spark, "readings_ingest")
    valid = F.col("sensor_id").isNotNull() & F.col("event_ms").isNotNull() & F.col("temperature").isNotNull()

    def typed(df: DataFrame) -> DataFrame:
        return df.select("seq", "sensor_id", F.timestamp_millis("event_ms").alias("event_time"), "temperature",
                         "arrived_at",
                         F.date_from_unix_date(F.floor(F.col("event_ms") / F.lit(86_400_000)).cast("int"))
                         .alias("event_date"))

    clean_dir, _ = ingest_with_quarantine(spark, data_dir, "readings", table_schema(spark, data_dir, "readings"),
                                          target_dir, valid, typed, ["seq"], ["event_date"],
                                          max_files_per_trigger=max_files)
    written = typed(read_table(spark, data_dir, "readings")).schema
    return read_folder(spark, clean_dir, written).select("seq", "sensor_id", "event_time", "temperature", "arrived_at")


def resumable_sensor_counts(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per-sensor record counts and temperature sums kept in checkpointed state.

    Each run drains the available input and stops; the next run with the same
    ``target_dir`` continues the totals.
    """
    target_dir = target_dir or fresh_work_dir(spark, "resumable_sensor_counts")
    totals = (_readings(spark, data_dir, max_files)
              .dropDuplicates(["seq"])
              .where(F.col("sensor_id").isNotNull())
              .groupBy("sensor_id")
              .agg(F.count(F.lit(1)).alias("records"), exact_sum("temperature").alias("temperature_sum")))
    words.run_to_batches(totals, target_dir, "update")
    return words.latest_per_key(spark, target_dir, ["sensor_id"], ["records", "temperature_sum"])


def watermarked_sensor_window_mean(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                                   delay: str = "5 seconds", size: str = "15 seconds",
                                   max_files: int | None = None) -> DataFrame:
    """15-second window means closed by a 5-second event-time watermark.

    Append mode: a window is written once, when the watermark passes its
    end; readings arriving behind the watermark are dropped, and the window
    state is evicted.
    """
    target_dir = target_dir or fresh_work_dir(spark, "watermarked_sensor_window_mean")
    usable = (_readings(spark, data_dir, max_files)
              .where(F.col("sensor_id").isNotNull() & F.col("event_ms").isNotNull()
                     & F.col("temperature").isNotNull())
              .dropDuplicates(["seq"]))
    means = tumbling_agg(usable, ["sensor_id"], F.timestamp_millis("event_ms"), size,
                         [F.count(F.lit(1)).alias("readings"), exact_mean("temperature").alias("mean_temperature")],
                         watermark=delay)
    drain(means.writeStream.format("parquet").option("path", f"{target_dir}/out")
          .option("checkpointLocation", f"{target_dir}/_checkpoint").outputMode("append"))
    return (spark.read.schema(means.schema).parquet(f"{target_dir}/out")
            .select("sensor_id", "window_start", "window_end", "readings", "mean_temperature"))


# ---------------------------------------------------------------------------
# DuckDB statements: the final results of the streams equal these batch statements.

_RECORDS = "(SELECT DISTINCT topic, partition, \"offset\", key, value, ts FROM messages WHERE value IS NOT NULL)"


def _split(sep_class: str) -> str:
    return (f"CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '{sep_class}+$', '') = '' "
            f"THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(value, '{sep_class}+$', ''), "
            f"'{sep_class}') END")


def _window_counts_sql(records: str, size_us: int, sep_class: str = "[ ]") -> str:
    start = f"(epoch_us(ts) // {size_us}) * {size_us}"
    return f"""
SELECT to_timestamp(0) + to_microseconds({start}) AS window_start,
       to_timestamp(0) + to_microseconds({start} + {size_us}) AS window_end, w AS word, count(*) AS count
FROM (SELECT ts, unnest({_split(sep_class)}) AS w FROM {records}) GROUP BY ALL
"""


_RECEIVED = f"""(SELECT r.* FROM {_RECORDS} r JOIN (
    SELECT topic, partition, min("offset") FILTER (WHERE value = '==END==') AS cut FROM {_RECORDS} GROUP BY ALL) c
  USING (topic, partition) WHERE c.cut IS NULL OR r."offset" < c.cut)"""

INTERVAL_WORD_COUNT_SQL = _window_counts_sql(_RECORDS, 3_000_000)
KAFKA_INTERVAL_WORD_COUNT_SQL = _window_counts_sql(f"(SELECT * FROM {_RECORDS} WHERE topic = 'lines')", 3_000_000)
RECEIVER_WORD_COUNT_SQL = _window_counts_sql(_RECEIVED, 3_000_000)
SLIDING_WORD_COUNT_SQL = _window_counts_sql(_RECORDS, 6_000_000)
TUMBLING_WORD_SUM_SQL = _window_counts_sql(_RECORDS, 5_000_000, "[ \\t\\n\\r\\f\\x0B]")
GRACEFUL_STOP_WORD_COUNT_SQL = INTERVAL_WORD_COUNT_SQL
RUNNING_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS count FROM (SELECT unnest({_split('[ ]')}) AS w FROM {_RECORDS}) GROUP BY ALL
"""
READINGS_INGEST_SQL = """
SELECT DISTINCT seq, sensor_id, to_timestamp(0) + to_milliseconds(event_ms) AS event_time, temperature, arrived_at
FROM readings WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND temperature IS NOT NULL
"""
RESUMABLE_SENSOR_COUNTS_SQL = """
SELECT sensor_id, count(*) AS records, CAST(sum(CAST(temperature AS DECIMAL(30,6))) AS DOUBLE) AS temperature_sum
FROM (SELECT DISTINCT * FROM readings) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""
