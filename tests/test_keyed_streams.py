"""Keyed stream jobs equal their table jobs when rows come late, in small batches and after a restart; side outputs are complete."""

from __future__ import annotations

import json
import os
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support import spark_rows
from tidepool.plans import logins, sensors, stream_reports
from tidepool.streaming import keyed


READING = pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()), ("event_ms", pa.int64()), ("temperature", pa.float64()),
                     ("arrived_at", pa.timestamp("us", tz="UTC"))])


class Parts:
    """Copies of tables whose rows are dealt at random over files, which appear one after another."""

    def __init__(self, source: str, folder: str, names: list[str], parts: int = 3):
        self.folder, self.parts = folder, {}
        for name in names:
            table = pq.read_table(f"{source}/{name}.parquet")
            place = np.random.default_rng(5).integers(0, parts, table.num_rows)
            self.parts[name] = [table.filter(pa.array(place == i)) for i in range(parts)]
            os.makedirs(f"{folder}/{name}.parquet")

    def deliver(self, number: int) -> None:
        for name, parts in self.parts.items():
            pq.write_table(parts[number], f"{self.folder}/{name}.parquet/part-{number}.parquet")


def readings(folder: str, rows: list[tuple], part: int) -> None:
    """Rows (seq, sensor, event_ms, temperature, arrival in ms), made up for the test."""
    os.makedirs(f"{folder}/readings.parquet", exist_ok=True)
    columns = [list(c) for c in zip(*rows, strict=True)]
    columns[4] = [1000 * ms for ms in columns[4]]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, READING.types, strict=True)], schema=READING), f"{folder}/readings.parquet/{part}.parquet")


HOUR = 3_600_000
T = 100 * HOUR


def test_late_readings_go_to_the_side_output(spark, scratch):
    rows = [[(1, "a", 20_000, 10.0, 20_000), (2, "a", 14_999, 5.0, 20_001), (3, None, 15_000, None, 20_002), (1, "a", 20_000, 10.0, 20_000)],
            [(4, "b", 14_000, 7.0, 20_003), (5, "a", 29_999, 11.0, 30_000), (6, "a", None, 1.0, 30_001)]]
    for i, part in enumerate(rows):
        readings(scratch, part, i)
        got = stream_reports.on_time_window_means(spark, scratch, target_dir=f"{scratch}/out")
    got = {(r.sensor_id, int(r.start)): (r.on_time, r.late, r.mean_temperature) for r in got.withColumn("start", F.unix_millis("window_start")).collect()}
    assert got == {("a", 15_000): (2, 0, 10.5), ("a", 0): (0, 1, None), (None, 15_000): (1, 0, None), ("b", 0): (0, 1, None)}
    late = stream_reports.late_readings_of(spark, f"{scratch}/out")
    assert late.columns == READING.names
    assert [r[:4] for r in sorted(late.collect())] == [(2, "a", 14_999, 5.0), (4, "b", 14_000, 7.0)]


def test_on_time_means_agree_with_the_table_job(spark, sf0001):
    means = stream_reports.on_time_window_means(spark, sf0001)
    flags = sensors.late_readings(spark, sf0001)
    assert means.agg(F.sum("on_time"), F.sum("late")).first()[:] == flags.agg(F.count_if(~F.col("is_late")), F.count_if("is_late")).first()[:]


def test_delays_of_merged_streams(spark, scratch):
    readings(f"{scratch}/in", [(1, "a", 0, 1.0, 5_000), (1, "a", 0, 1.0, 5_000), (2, "a", None, 1.0, 6_000), (3, "a", 1, 1.0, HOUR + 10)], 0)
    switches = {"seq": [1], "sensor_id": ["a"], "event_ms": [0], "duration_ms": [5], "arrived_at": [5_001_000]}
    attempts = {"seq": [1, 2], "user_id": ["u", "u"], "ip": ["i", "i"], "event_type": ["x", "x"], "event_time": ["2", "2000000000000"], "arrived_at": [1_000_000] * 2}
    for name, table in (("gate_switches", switches), ("logins", attempts)):
        table["arrived_at"] = pa.array(table["arrived_at"], pa.timestamp("us", tz="UTC"))
        pq.write_table(pa.table(table), f"{scratch}/in/{name}.parquet")
    got = stream_reports.stream_delay_report(spark, f"{scratch}/in", target_dir=f"{scratch}/out").withColumn("hour_start", F.unix_seconds("hour_start"))
    assert spark_rows(got) == [("gate_switches", 0, 1, 1, 0, 1, 5001), ("logins", 0, 2, 2, 1, 0, -1000),
                               ("readings", 0, 3, 2, 1, 0, 5000), ("readings", 3600, 1, 1, 0, 1, HOUR + 9)]


class CountedState(dict):
    """A stand-in for the state store that counts what is written."""
    writes = 0

    def getValue(self, key):
        return self[key]

    def containsKey(self, key):
        return key in self

    def updateValue(self, key, value):
        self.writes += 1
        self[key] = value

    def exists(self):
        return False

    update = registerTimer = deleteTimer = lambda self, *_: None
    listTimers = lambda self: []


def test_a_busy_keys_slices_are_stored_once(monkeypatch):
    monkeypatch.setattr(keyed, "HELD_EVENTS", 10)
    job = keyed.OrderedReplay("k", 2, lambda n, event: ([(n or [0])[0] + 1], [event[1], (n or [0])[0] + 1]), None, None)
    job.handle = job.index = CountedState()
    job.slices = CountedState()
    events = [(i % 5 * HOUR + i, i, 1) for i in range(500)]
    rows = [Row(k="a", events=pickle.dumps(events[i:i + 7])) for i in range(0, 500, 7)]
    clock = type("Clock", (), {"getCurrentWatermarkInMs": lambda self: 0})()
    sent = [json.loads(r.results) for r in job.handleInputRows(("a",), iter(rows + rows[:9]), clock)]
    order = sorted(range(500), key=lambda i: (i % 5, i))
    assert [r for results in sent for r in results] == [[seq, n] for n, seq in enumerate(order, 1)]
    assert job.slices.writes == 5
