"""Ingests without valid rows, feeds whose marker comes late, and odd JSON lines; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import spark_rows
from tidepool.plans import ads, streams, users

READING = "seq long, sensor_id string, event_ms long, temperature double, arrived_at timestamp"
MESSAGE = "topic string, partition int, offset long, key string, ts timestamp, value string"


@pytest.mark.parametrize("lines", [[], ["bad line", ""]])
def test_click_ingest_without_valid_lines_is_empty(spark, scratch, lines):
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/ad_log.parquet")
    assert ads.ad_clicks_ingest(spark, scratch).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, None, 5, 1.0, dt.datetime(2026, 1, 1))]])
def test_reading_ingest_without_valid_rows_is_empty(spark, scratch, rows):
    spark.createDataFrame(rows, READING).write.parquet(f"{scratch}/readings.parquet")
    assert streams.readings_ingest(spark, scratch).collect() == []


def test_a_marker_that_arrives_late_still_ends_its_feed(spark, scratch):
    start = dt.datetime(2026, 1, 1)
    rows = [("t", 0, i, None, start, v) for i, v in enumerate(["a b", "a", "==END==", "after", "==END=="])]
    folder, target = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame(rows[3:] + rows[:1], MESSAGE).coalesce(1).write.parquet(f"{folder}/messages.parquet")
    streams.receiver_word_count(spark, folder, target_dir=target)
    spark.createDataFrame(rows[1:3], MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/messages.parquet")
    got = streams.receiver_word_count(spark, folder, target_dir=target)
    assert spark_rows(got.select("word", "count")) == [("a", 2), ("b", 1)]


def test_repeated_json_names_and_blank_lines(spark, scratch):
    lines = ['{"name":"a","name":"b","age":1}', "\t", " \t ", '{"name":"c"}', "[1]"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/person_json.parquet")
    assert spark_rows(users.json_person_records(spark, scratch)) == [("b", 1), ("c", None)]
