"""Audiences, takeover runs, word index, inventory and window rules against rows worked out by hand, plain Python and SQL."""

from __future__ import annotations

import collections
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same, duck, spark_rows
from tidepool.operators.ordered import SLICE_SECONDS_CONF
from tidepool.plans import audiences, logins, sensors


def test_a_user_who_clicked_every_ad_is_split_into_blocks(spark):
    ads = [f"ad{i:03d}" for i in range(60)]
    members = spark.createDataFrame([("all", a) for a in ads] + [("few", a) for a in ads[:3]], "user string, ad string")
    got = {(r.ad_a, r.ad_b): r.shared_users for r in audiences.shared_audiences(members, block=7).collect()}
    assert got == {(a, b): 2 if b in ads[:3] else 1 for i, b in enumerate(ads) for a in ads[:i]}


def click_log(spark, scratch, lines):
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/ad_log.parquet")
    return scratch


def test_suggestions_are_new_to_the_user(spark, scratch):
    folder = click_log(spark, scratch, ["1 p c u1 a", "1 p c u1 a", "1 p c u1 b", "1 p c u2 a", "1 p c u2 c", "1 p c u3 b", "1 p c u3 c", "1 p c u4 d", "1 p c  a", "bad"])
    # a: u1 u2; b: u1 u3; c: u2 u3; each two share one of three users.
    assert spark_rows(audiences.recommended_ads(spark, folder)) == [("u1", 1, "c", 666666), ("u2", 1, "b", 666666), ("u3", 1, "a", 666666)]


def test_suggestions_in_blocks_equal_plain_python_and_scores_stay_in_their_task(spark, scratch, monkeypatch):
    dice = random.Random(5)
    own = {f"u{u}": {f"ad{dice.randrange(25)}" for _ in range(dice.randint(1, 6))} for u in range(80)}
    fans = {ad: {u for u in own if ad in own[u]} for ad in set().union(*own.values())}
    expected = []
    for user, known in own.items():
        scores = {ad: sum(1_000_000 * len(fans[ad] & fans[k]) // len(fans[ad] | fans[k]) for k in known) for ad in fans.keys() - known}
        best = sorted((-score, ad) for ad, score in scores.items() if score)[:3]
        expected += [(user, rank, ad, -score) for rank, (score, ad) in enumerate(best, 1)]
    for name, few in (("GROUP_CLICKS", 10), ("BLOCK_PAIRS", 40), ("HELD_SCORES", 50)):
        monkeypatch.setattr(audiences, name, few)
    found = audiences.recommended_ads(spark, click_log(spark, scratch, [f"1 p c {u} {ad}" for u, ads in own.items() for ad in ads]))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert not re.search(r"Exchange hashpartitioning\(user#\d+, ad#", found._jdf.queryExecution().executedPlan().toString())


def test_reach_grows_from_stored_days(spark, scratch):
    day = 86_400_000
    lines = [f"{d * day + i} p c u{(d * 500 + i) % 3000} a" for d in range(4) for i in range(1000)] + ["5 p c u1 b", "5 p c u1 b", "x p c u1 b"]
    rows = audiences.ad_reach_by_day(spark, click_log(spark, scratch, lines), f"{scratch}/daily").orderBy("ad", "day").collect()
    exact = [("a", 1000, 1000, 1000), ("a", 1000, 1000, 1500), ("a", 1000, 1000, 2000), ("a", 1000, 1000, 2500), ("b", 2, 1, 1)]
    for row, (ad, clicks, users, reach) in zip(rows, exact, strict=True):
        assert (row.ad, row.clicks) == (ad, clicks) and abs(row.users - users) <= 0.05 * users and abs(row.reach - reach) <= 0.05 * reach


ATTEMPTS = "seq long, user_id string, ip string, event_type string, event_sec long"


def plain_takeovers(rows):
    users, out = collections.defaultdict(list), []
    for row in set(rows):
        users[row[1]].append(row)
    for user, own in users.items():
        own.sort(key=lambda r: (r[4], r[0]))
        for i, row in enumerate(own):
            first = i
            while row[3] == "success" and first and own[first - 1][3] == "fail" and own[first][4] - own[first - 1][4] < 10:
                first -= 1
            if i - first >= 2:
                out.append((user, row[0], row[2], own[first][0], i - first))
    return sorted(out)


@pytest.mark.parametrize("slice_seconds", ["3600", "7"])
def test_takeover_runs_cross_slices(spark, slice_seconds):
    rng = random.Random(2)
    rows = [(i, rng.choice("uv"), rng.choice(["x", None]), rng.choice(["fail"] * 6 + ["success", "FAIL", None]), rng.randrange(4000)) for i in range(1500)]
    spark.conf.set(SLICE_SECONDS_CONF, slice_seconds)
    try:
        got = logins.takeover_suspects(spark.createDataFrame(rows + rows[:50], ATTEMPTS))
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == plain_takeovers(rows)
    finally:
        spark.conf.unset(SLICE_SECONDS_CONF)


def test_largest_drop_within_a_window(spark, scratch, sf0001):
    values = {0: [50, 53, 51, 54, 50.5], 10_000: [50, 51, 54], 20_000: [7.0]}
    rows = [(start + i, "s", start + i, float(v)) for start, own in values.items() for i, v in enumerate(own)]
    (spark.createDataFrame(rows[::-1] + rows[:2] + [(99, "s", None, 1.0)], "seq long, sensor_id string, event_ms long, temperature double")
     .write.parquet(f"{scratch}/readings.parquet"))
    got = sensors.window_temperature_drops(spark, scratch).orderBy("window_start").collect()
    assert [(r.readings, r.largest_drop) for r in got] == [(5, 3.5), (3, 0.0), (1, 0.0)]
    readings = {r["seq"]: r for r in pq.read_table(f"{sf0001}/readings.parquet").to_pylist()}
    usable = [r for r in readings.values() if None not in (r["sensor_id"], r["event_ms"], r["temperature"])]
    assert sensors.window_temperature_drops(spark, sf0001).groupBy().sum("readings").first()[0] == len(usable)


@pytest.mark.parametrize("data", ["odd", "sf0001"])
def test_minute_series_equals_its_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(sensors.sensor_minute_series(spark, folder), duck(folder), sensors.SENSOR_MINUTE_SERIES_SQL, ["sensor_id", "minute", "temperature", "age_ms"])


def test_a_series_ends_an_hour_after_the_last_reading(spark):
    rows = [(1, "a", 60_000, 1.0), (2, "a", 60_000, 2.0), (3, "a", 130_000, 3.0)]
    got = [(r.temperature, r.age_ms) for r in sensors.even_series(spark.createDataFrame(rows, "seq long, sensor_id string, event_ms long, temperature double")).orderBy("minute").collect()]
    assert got == [(2.0, 0), (2.0, 60_000), *((3.0, 50_000 + 60_000 * i) for i in range(60))]
