from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same, duck
from tidepool.plans import streams as st

PAIRS = [
    (st.interval_word_count, st.INTERVAL_WORD_COUNT_SQL),
    (st.kafka_interval_word_count, st.KAFKA_INTERVAL_WORD_COUNT_SQL),
    (st.receiver_word_count, st.RECEIVER_WORD_COUNT_SQL),
    (st.sliding_word_count, st.SLIDING_WORD_COUNT_SQL),
    (st.tumbling_word_sum, st.TUMBLING_WORD_SUM_SQL),
    (st.running_word_count, st.RUNNING_WORD_COUNT_SQL),
    (st.graceful_stop_word_count, st.GRACEFUL_STOP_WORD_COUNT_SQL),
    (st.readings_ingest, st.READINGS_INGEST_SQL),
    (st.resumable_sensor_counts, st.RESUMABLE_SENSOR_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_final_result_matches_sql(spark, odd, fn, sql):
    assert assert_same(fn(spark, odd), duck(odd), sql) > 0


def _split_table(spark, src_dir, name, out_dir, parts):
    """Copy a table into ``parts`` files that arrive newest first, as separate arrivals."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    order = "arrived_at" if "arrived_at" in df.columns else "ts"
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.desc(order))))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{out_dir}/{name}.parquet/arrival={i:03d}")


def test_running_totals_survive_restarts(spark, odd, scratch):
    """Three runs over input arriving in three steps give the batch totals, nothing doubled."""
    data = f"{scratch}/data"
    _split_table(spark, odd, "messages", f"{scratch}/staged", 3)
    target = f"{scratch}/job"
    import shutil
    for i in range(1, 4):
        shutil.copytree(f"{scratch}/staged/messages.parquet/arrival={i:03d}",
                        f"{data}/messages.parquet/arrival={i:03d}")
        out = st.running_word_count(spark, data, target_dir=target)
    assert_same(out, duck(odd), st.RUNNING_WORD_COUNT_SQL)


def test_sensor_totals_resume(spark, odd, scratch):
    data = f"{scratch}/data"
    _split_table(spark, odd, "readings", f"{scratch}/staged", 2)
    import shutil
    target = f"{scratch}/job"
    for i in (1, 2):
        shutil.copytree(f"{scratch}/staged/readings.parquet/arrival={i:03d}",
                        f"{data}/readings.parquet/arrival={i:03d}")
        out = st.resumable_sensor_counts(spark, data, target_dir=target)
    assert_same(out, duck(odd), st.RESUMABLE_SENSOR_COUNTS_SQL)


def test_ingest_loses_no_old_record(spark, odd, scratch):
    """Files newest first, one a batch: clean and quarantined readings are the distinct ones of the table."""
    _split_table(spark, odd, "readings", scratch, 4)
    target = f"{scratch}/job"
    assert_same(st.readings_ingest(spark, scratch, target, max_files=1), duck(odd), st.READINGS_INGEST_SQL)
    clean, rest = (spark.read.parquet(f"{target}/{part}").count() for part in ("clean", "quarantine"))
    assert clean + rest == spark.read.parquet(f"{odd}/readings.parquet").select("seq").distinct().count()


def test_watermarked_means_close_windows_once(spark, odd, scratch):
    out = st.watermarked_sensor_window_mean(spark, odd, target_dir=scratch)
    rows = out.collect()
    assert rows and all(r.readings >= 1 for r in rows)
    keys = [(r.sensor_id, r.window_start) for r in rows]
    assert len(keys) == len(set(keys))
