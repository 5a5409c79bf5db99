"""What jobs deliver beside their result: documents sent to an index, and readings passed on."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from tests.support import assert_same, duck, spark_rows
from tidepool.plans import sensors


@pytest.mark.parametrize("job", [sensors.cold_reading_alarms, sensors.first_reading_per_sensor])
def test_all_readings_are_passed_on_unchanged(spark, odd, scratch, job):
    result = job(spark, odd, target_dir=f"{scratch}/out")
    assert spark_rows(result) == spark_rows(job(spark, odd))
    passed = spark.read.parquet(f"{scratch}/out/readings")
    assert_same(passed, duck(odd), "SELECT DISTINCT * FROM readings", ["seq", "sensor_id", "event_ms", "temperature", "arrived_at"])
