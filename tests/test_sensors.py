from __future__ import annotations

import math

import pytest

from tests.support import assert_same, duck
from tidepool.operators import alerts
from tidepool.operators.lateness import arrival_watermark
from tidepool.operators.ordered import ordered_slices
from tidepool.plans import sensors as s

PAIRS = [
    (s.sensor_window_min, s.SENSOR_WINDOW_MIN_SQL),
    (s.sensor_window_mean, s.SENSOR_WINDOW_MEAN_SQL),
    (s.sensor_window_min_max, s.SENSOR_WINDOW_MIN_MAX_SQL),
    (s.site_hourly_temperature, s.SITE_HOURLY_TEMPERATURE_SQL),
    (s.readings_per_sensor, s.READINGS_PER_SENSOR_SQL),
    (s.temperature_sum_by_sensor, s.TEMPERATURE_SUM_BY_SENSOR_SQL),
    (s.bucketed_max_sum_by_sensor, s.BUCKETED_MAX_SUM_SQL),
    (s.int_mean_gate_duration, s.INT_MEAN_GATE_DURATION_SQL),
    (s.readings_above_threshold, s.READINGS_ABOVE_THRESHOLD_SQL),
    (s.cold_reading_alarms, s.COLD_READING_ALARMS_SQL),
    (s.temperature_jump_alerts, s.TEMPERATURE_JUMP_ALERTS_SQL),
    (s.temperature_jump_alerts_from_zero, s.TEMPERATURE_JUMP_ALERTS_FROM_ZERO_SQL),
    (s.temperature_jump_alerts_ttl, s.TEMPERATURE_JUMP_ALERTS_TTL_SQL),
    (s.high_temperature_running_count, s.HIGH_TEMPERATURE_RUNNING_COUNT_SQL),
    (s.rolling_temperature_sum, s.ROLLING_TEMPERATURE_SUM_SQL),
    (s.first_reading_per_sensor, s.FIRST_READING_PER_SENSOR_SQL),
    (s.sensor_activity_sessions, s.SENSOR_ACTIVITY_SESSIONS_SQL),
    (s.jump_alerts_top_sensors_per_site, s.JUMP_ALERTS_TOP_SENSORS_PER_SITE_SQL),
    (s.sensor_registry_lookup, s.SENSOR_REGISTRY_LOOKUP_SQL),
    (s.sensor_registry_join, s.SENSOR_REGISTRY_JOIN_SQL),
    (s.gated_readings, s.GATED_READINGS_SQL),
    (s.gate_status, s.GATE_STATUS_SQL),
    (s.late_readings, s.LATE_READINGS_SQL),
    (s.marker_watermark_late, s.MARKER_WATERMARK_LATE_SQL),
    (s.late_rate_by_sensor, s.LATE_RATE_BY_SENSOR_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_at_sf001(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), duck(sf001), sql) > 0


def test_ordered_slices_equal_single_window(spark, sf001):
    """Tiny slices (many per sensor) must give the same rows as one window per sensor."""
    con = duck(sf001)
    spark.conf.set("tidepool.ordered.sliceSeconds", "7")
    try:
        for fn, sql in [(s.temperature_jump_alerts_ttl, s.TEMPERATURE_JUMP_ALERTS_TTL_SQL),
                        (s.rolling_temperature_sum, s.ROLLING_TEMPERATURE_SUM_SQL),
                        (s.sensor_activity_sessions, s.SENSOR_ACTIVITY_SESSIONS_SQL),
                        (s.gate_status, s.GATE_STATUS_SQL),
                        (s.late_readings, s.LATE_READINGS_SQL)]:
            assert_same(fn(spark, sf001), con, sql)
    finally:
        spark.conf.unset("tidepool.ordered.sliceSeconds")


def _rise_model(rows, delay):
    """Sequential model of the rise timer for one key: rows are (ts, seq, value)."""
    out, prev, pending, armed = [], None, None, None
    for ts, _seq, v in sorted(rows):
        if pending is not None and pending < ts:
            out.append((armed, pending))
            pending = None
        if prev is not None:
            if v > prev and pending is None:
                pending, armed = ts + delay, ts
            elif v < prev and pending is not None:
                pending = None
        prev = v
    if pending is not None:
        out.append((armed, pending))
    return out


def _rise_rows(spark, rows, delay, slice_seconds=None):
    df = spark.createDataFrame([("k", t, i, float(v)) for i, (t, v) in enumerate(rows)],
                               "sensor_id string, event_ms long, seq long, temperature double")
    if slice_seconds:
        spark.conf.set("tidepool.ordered.sliceSeconds", str(slice_seconds))
    try:
        got = alerts.rising_alerts(df, "sensor_id", "event_ms", "seq", "temperature", delay).collect()
    finally:
        spark.conf.unset("tidepool.ordered.sliceSeconds")
    return sorted((r.armed_ms, r.fired_ms) for r in got)


def test_rise_fixtures(spark):
    assert _rise_rows(spark, [(0, 1), (1, 2), (5, 2), (12, 3)], 10) == [(1, 11), (12, 22)]
    assert _rise_rows(spark, [(0, 1), (1, 2), (11, 1)], 10) == []


def test_rise_matches_model_at_sf001(spark, sf001):
    con = duck(sf001)
    rows = con.execute(f"SELECT sensor_id, event_ms, seq, temperature FROM {s._USABLE}").fetchall()
    by_key = {}
    for k, t, q, v in rows:
        by_key.setdefault(k, []).append((t, q, v))
    want = sorted((k, a, f) for k, rs in by_key.items() for a, f in _rise_model(rs, 1000))
    got = sorted((r.sensor_id, r.armed_ms, r.fired_ms) for r in s.rising_temperature_alerts(spark, sf001).collect())
    assert got == want and len(got) > 0


def test_rise_slices_match_model(spark):
    import random
    rnd = random.Random(7)
    rows, t = [], 0
    for _ in range(400):
        t += rnd.choice([0, 200, 500, 900, 1000, 1500])
        rows.append((t, rnd.choice([1.0, 2.0, 3.0, 2.0, 4.0])))
    want = sorted(_rise_model([(t, i, v) for i, (t, v) in enumerate(rows)], 1000))
    assert _rise_rows(spark, rows, 1000, slice_seconds=2.5) == want


def test_one_wrong_clock_leaves_slices_even(spark):
    times = [0, *(1_600_000_000_000 + i * 60_000 for i in range(600))]
    df = spark.createDataFrame([("k", t, i) for i, t in enumerate(times)], "k string, ts long, seq long")
    sizes = [r["count"] for r in ordered_slices(df, ["k"], ["ts", "seq"], "ts").df.groupBy("_slice").count().collect()]
    assert max(sizes) == 60


def test_watermark_over_ten_years_of_arrivals(spark):
    day = 86_400_000_000
    rows = [(i, i * 100 * day, 5_000 if i == 20 else i * 10_000) for i in range(37)]
    df = spark.createDataFrame(rows, "seq long, arrival long, event_ms long")
    out = arrival_watermark(df, "arrival", "seq", "event_ms", df.event_ms, 1_000)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert [(r.seq, r.watermark_ms) for r in out.where("is_late").collect()] == [(20, 189_000)]


def test_gate_fixture(spark):
    readings = spark.createDataFrame([(i, "s", t * 1000, 1.0) for i, t in enumerate([9, 10, 15, 20, 21])],
                                     "seq long, sensor_id string, event_ms long, temperature double")
    switches = spark.createDataFrame([(0, "s", 10_000, 10_000), (1, "s", 12_000, 1_000)],
                                     "seq long, sensor_id string, event_ms long, duration_ms long")
    out = alerts.gate_open(readings, switches, "sensor_id", "event_ms", "seq", "duration_ms")
    passed = sorted(r.event_ms for r in out.where("kind = 'reading' AND is_open").collect())
    assert passed == [10_000, 15_000, 20_000]


def test_ttl_fixture(spark):
    df = spark.createDataFrame([("k", 0, 0, 10.0), ("k", 3_600_000, 1, 11.0), ("k", 7_201_000, 2, 11.0)],
                               "sensor_id string, event_ms long, seq long, temperature double")
    out = alerts.jump_alerts(df, "sensor_id", "event_ms", "seq", "temperature", 2.0, initial=0.0, ttl=3_600_000)
    assert sorted((r.event_ms, r.diff) for r in out.collect()) == [(0, 10.0), (7_201_000, 11.0)]


def test_watermark_fixtures(spark):
    df = spark.createDataFrame([(0, 100_000, "a"), (1, 95_000, "a"), (2, 94_000, "a")],
                               "seq long, event_ms long, sensor_id string")
    out = arrival_watermark(df, "seq", "seq", "event_ms", df.event_ms, 5_000)
    assert [r.seq for r in out.where("is_late").collect()] == [2]
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0, 100_000, "m"), (1, 500_000, "x"), (2, 40_000, "x"), (3, 39_000, "x")],
                               "seq long, event_ms long, sensor_id string")
    out = arrival_watermark(df, "seq", "seq", "event_ms",
                            F.when(F.col("sensor_id") == "m", F.col("event_ms")), 60_000)
    assert [r.seq for r in out.where("is_late").collect()] == [3]


def test_quantiles_within_rank_tolerance(spark, sf001):
    con = duck(sf001)
    vals = {}
    for k, v in con.execute(f"SELECT sensor_id, temperature FROM {s._USABLE}").fetchall():
        vals.setdefault(k, []).append(v)
    got = s.approx_temperature_quantiles(spark, sf001).collect()
    assert len(got) == len(vals)
    for r in got:
        xs = sorted(vals[r.sensor_id])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p95
        for q, v in [(0.5, r.p50), (0.95, r.p95)]:
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol
