"""Charged clicks against walking through each user's clicks in order."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tidepool.plans import billing

HOUR = 3_600_000


def plain_bill(lines: list[str], pause: int) -> list[tuple]:
    times, clicks, charged = defaultdict(list), Counter(), Counter()

    def day(ms: int) -> dt.date:
        return dt.date(1970, 1, 1) + dt.timedelta(days=ms // billing.DAY_MS)

    for line in lines:
        f = line.split(" ")
        if len(f) >= 5 and re.fullmatch("[0-9]{1,13}", f[0]) and f[3] and f[4]:
            times[f[3], f[4]].append(int(f[0]))
            clicks[f[4], day(int(f[0]))] += 1
    for (_, ad), own in times.items():
        last = None
        for ms in sorted(own):
            if last is None or ms >= last + pause:
                last = ms
                charged[ad, day(ms)] += 1
    return sorted((*key, n, charged[key]) for key, n in clicks.items())


def test_free_clicks_do_not_prolong_the_pause(spark, scratch):
    rows = [("u", "a", h * HOUR) for h in (50, 0, 30, 20, 0)]
    got = billing.charge_clicks(spark.createDataFrame(rows, "user string, ad string, ms long"), scratch + "/charges")
    assert sorted(r.ms // HOUR for r in got.collect()) == [0, 30]


@pytest.mark.parametrize("data", ["odd", "sf0001"])
def test_bills_equal_walking_through_the_log(spark, request, data):
    folder = request.getfixturevalue(data)
    lines = [r["line"] for r in pq.read_table(f"{folder}/ad_log.parquet").to_pylist() if r["line"] is not None]
    assert sorted(map(tuple, billing.billable_ad_clicks(spark, folder).collect())) == plain_bill(lines, billing.DAY_MS)


def test_long_runs_of_periods_and_gaps(spark, scratch):
    rng = random.Random(4)
    # Made-up log lines: few users and ads over many days, one busy pair, and a stray clock.
    lines = [f"{rng.randrange(12 * billing.DAY_MS)} 1 1 {rng.choice('uuuuvw')} {rng.choice('aaab')}" for _ in range(400)]
    lines += lines[:30] + ["9999999999999 1 1 u a", "12345678901234 1 1 u a", "5 1 1  a", "", "5 1 1 u b extra"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/ad_log.parquet")
    for pause in (billing.DAY_MS, 50 * HOUR):
        assert sorted(map(tuple, billing.billable_ad_clicks(spark, scratch, pause).collect())) == plain_bill(lines, pause)


def test_a_log_without_clicks_has_no_bill(spark, scratch):
    spark.createDataFrame([("bad line",)], "line string").write.parquet(f"{scratch}/ad_log.parquet")
    assert billing.billable_ad_clicks(spark, scratch).collect() == []
