"""Physical-plan checks: pushdown, pruning, no per-row Python, shuffle counts."""

from __future__ import annotations

import re

import pytest

from tidepool.operators import ordered
from tidepool.plans import  sensors, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(sensors.sensor_window_min(spark, sf001))
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(event_ms), IsNotNull(temperature)]" in plan
    assert "ReadSchema: struct<sensor_id:string,event_ms:bigint,temperature:double>" in plan


def test_ordered_job_dedupes_without_its_own_shuffle(spark, sf001):
    """Dedupe runs inside the (sensor, slice) partitioning: no exchange on seq,
    no sort-based first() aggregate.  The static plan holds at most two
    exchanges of the sliced rows (row branch and per-slice summary branch);
    adaptive execution runs the second as a reuse of the first."""
    plan = _plan(sensors.temperature_jump_alerts(spark, sf001))
    row_exchanges = re.findall(r"Exchange hashpartitioning\(sensor_id#\d+, _slice#\d+L?, \d+\), REPARTITION", plan)
    assert 1 <= len(row_exchanges) <= 2
    assert not re.search(r"Exchange hashpartitioning\(seq#", plan)
    assert "first(" not in plan


def test_range_read_pushes_each_range(spark, sf001):
    plan = _plan(users.jdbc_range_read(spark, sf001))
    assert plan.count("PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,") == 3


def test_ordered_jobs_take_more_tasks_for_more_rows(spark, monkeypatch):
    """Merged by their compressed size, all these rows would go to one task."""
    monkeypatch.setattr(ordered, "TASK_ROWS", 100)
    rows = spark.range(5000).selectExpr("id % 50 AS sensor_id", "id * 60000 AS event_ms", "id AS seq", "double(id) AS temperature")
    sliced = ordered.ordered_slices(rows, ["sensor_id"], ["event_ms", "seq"], "event_ms", dedupe=True).result()
    held = [n for n in sliced.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()]
    assert len(held) == 50 and sum(held) == 5000 and max(held) < 500
