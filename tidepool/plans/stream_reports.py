"""Streaming reports on lateness: window means of on-time readings with a side output for late ones, and delays by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.common import EXACT_DECIMAL
from tidepool.functions.text import is_digits
from tidepool.operators.lateness import arrival_watermark
from tidepool.plans.sensors import KEY, SEQ, TEMP, TS, split_late
from tidepool.sources.tables import stream_table
from tidepool.streaming.runner import batch_folder_sink, drain, read_batches
from tidepool.streaming.words import latest_per_key, run_to_batches


def on_time_window_means(spark: SparkSession, data_dir: str, target_dir: str | None = None, size: str = "15 seconds",
                         delay_ms: int = 5_000, max_files: int | None = None) -> DataFrame:
    """Mean temperature of each sensor and window from readings that arrive on time, and how many came late.

    A reading is late if an earlier one, of any sensor, is more than ``delay_ms`` ahead of it in
    event time.  Late readings are written unchanged below ``target_dir``/late (``late_readings_of``).
    Each batch leaves its greatest event time for the next, and sums and counts that add
    up; all are folders of the batch's number, so a batch done twice counts once.  Batches come in
    order of arrival, as a broker delivers them.
    """
    target_dir = target_dir or fresh_work_dir(spark, "on_time_window_means")
    source = stream_table(spark, data_dir, "readings", max_files_per_trigger=max_files)

    def sums(rows: DataFrame) -> DataFrame:
        on_time = ~F.col("is_late")
        return (rows.groupBy(KEY, F.window(F.timestamp_millis(TS), size)["start"].alias("window_start"))
                .agg(F.count_if(on_time).alias("on_time"), F.count_if("is_late").alias("late"), F.count(F.when(on_time, F.col(TEMP))).alias("n"),
                     F.sum(F.when(on_time, F.col(TEMP).cast(EXACT_DECIMAL))).alias("total")))

    write_sums = batch_folder_sink(f"{target_dir}/sums", sums)
    write_late = batch_folder_sink(f"{target_dir}/late", lambda rows: split_late(rows)[1].select(source.columns))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.parquet(f"{target_dir}/greatest/batch_id={batch_id - 1}").first()[0] if batch_id else None
        flagged = arrival_watermark(batch.withColumn("_arrival", F.unix_micros("arrived_at")), "_arrival", SEQ, TS, F.col(TS), delay_ms, dedupe=False)
        carried = F.lit(None if before is None else before - delay_ms).cast("long")
        flagged = flagged.withColumn("is_late", F.coalesce(F.col(TS) < F.greatest("watermark_ms", carried), F.lit(False))).persist()
        try:
            write_sums(flagged, batch_id)
            write_late(flagged, batch_id)
            greatest = flagged.agg(F.greatest(F.max(TS), F.lit(before).cast("long")).alias("event_ms"))
            greatest.write.mode("overwrite").parquet(f"{target_dir}/greatest/batch_id={batch_id}")
        finally:
            flagged.unpersist()

    drain(source.where(F.col(TS).isNotNull()).dropDuplicates([SEQ]).writeStream
          .option("checkpointLocation", f"{target_dir}/_checkpoint").foreachBatch(write))
    total = F.sum("total").cast("double")
    return (read_batches(spark, f"{target_dir}/sums").groupBy(KEY, "window_start")
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.try_divide(total, F.sum("n").cast("double")).alias("mean_temperature")))


def late_readings_of(spark: SparkSession, target_dir: str) -> DataFrame:
    """The side output of ``on_time_window_means``: every late reading as it came."""
    return read_batches(spark, f"{target_dir}/late").drop("batch_id")


def stream_delay_report(spark: SparkSession, data_dir: str, target_dir: str | None = None, late_ms: int = 5_000,
                        max_files: int | None = None) -> DataFrame:
    """What the reading, switch and login streams delivered in each hour, how much of it repeatedly, and how late.

    The three streams are merged into one.  Its state has one row for each record, so copies are
    told apart from records whenever they come; hours are summed up from these rows.
    """
    login_ms = F.when(is_digits(F.col("event_time"), 1, 10), F.col("event_time").cast("long") * 1000)
    parts = [stream_table(spark, data_dir, name, max_files_per_trigger=max_files)
             .select(F.lit(name).alias("stream"), SEQ, (F.unix_millis("arrived_at") - ms).alias("delay"), F.date_trunc("hour", "arrived_at").alias("hour_start"))
             for name, ms in (("readings", F.col(TS)), ("gate_switches", F.col(TS)), ("logins", login_ms))]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    records = merged.groupBy("stream", SEQ, "hour_start").agg(F.count("*").alias("copies"), F.max("delay").alias("delay"))
    target_dir = target_dir or fresh_work_dir(spark, "stream_delay_report")
    run_to_batches(records, target_dir)
    latest = latest_per_key(spark, target_dir, ["stream", SEQ, "hour_start"], ["copies", "delay"])
    return (latest.groupBy("stream", "hour_start")
            .agg(F.sum("copies").alias("delivered"), F.count("*").alias("records"), F.count_if(F.col("delay").isNull()).alias("undated"),
                 F.count_if(F.col("delay") > late_ms).alias("late"), F.max("delay").alias("max_delay_ms")))
