from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, duck
from tidepool.plans import ads


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flagship_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    df = ads.top_ads_by_province(spark, data)
    n = assert_same(df, duck(data), ads.TOP_ADS_BY_PROVINCE_SQL, ["province", "rank", "ad", "clicks"])
    assert n > 0


def test_flagship_plans_group_limit(spark, sf001):
    plan = ads.top_ads_by_province(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_parse_and_hourly_match_sql(spark, odd):
    con = duck(odd)
    assert_same(ads.ad_log_parse(spark, odd), con, ads.AD_LOG_PARSE_SQL)
    assert_same(ads.hourly_top_ads_by_province(spark, odd), con, ads.HOURLY_TOP_ADS_BY_PROVINCE_SQL)


def test_parse_boundaries(spark):
    lines = spark.createDataFrame([("0 p c u x",), ("0  c u x",), ("0 p",), ("",), ("   ",),
                                   ("1 09 c u x\r",), ("1 9 c u x  ",)], "line string")
    got = {r.line: (r.province, r.ad, r.weight) for r in ads.parse_ad_log(lines).collect()}
    assert got["0 p c u x"] == ("p", "x", 1)
    assert got["0  c u x"] == ("-1", "-1", 0)
    assert got["0 p"] == ("-1", "-1", 0)
    assert got[""] == ("-1", "-1", 0)
    assert got["   "] == ("-1", "-1", 0)
    assert got["1 09 c u x\r"] == ("09", "x\r", 1)
    assert got["1 9 c u x  "] == ("9", "x", 1)


def test_top_three_ties_by_ad(spark):
    rows = [("0 p c u w",)] * 3 + [("0 p c u x",), ("0 p c u y",), ("0 p c u z",)] * 2
    df = ads.top_ads(ads.parse_ad_log(spark.createDataFrame(rows, "line string")))
    assert [(r.rank, r.ad, r.clicks) for r in df.orderBy("rank").collect()] == [
        (1, "w", 3), (2, "x", 2), (3, "y", 2)]


def test_click_times_beyond_timestamps_are_set_aside(spark, scratch):
    lines = spark.createDataFrame([("99999999999999999 1 2 3 4",), ("1761962400000 1 2 3 4",)], "line string")
    assert ads.hourly_top_ads(lines).count() == 1
    clicks, rest = ads.ingest_clicks(lines, f"{scratch}/clicks")
    assert spark.read.parquet(rest).select("line").collect()[0].line == "99999999999999999 1 2 3 4"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert str(ads.classify_clicks(lines).where("outcome = 'valid'").first().click_date) == "2025-11-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_an_ad_without_named_users_counts_one(spark):
    lines = spark.createDataFrame([("0 p c  x",)], "line string")
    assert ads.approx_distinct_users(lines).first().approx_users == 1


def test_ingest_splits_every_line_once(spark, odd, scratch):
    df = ads.ad_clicks_ingest(spark, odd, f"{scratch}/clicks")
    con = duck(odd)
    assert_same(df, con, ads.AD_CLICKS_INGEST_SQL)
    total = con.execute("SELECT count(*) FROM ad_log").fetchone()[0]
    assert df.count() + spark.read.parquet(f"{scratch}/clicks/outcome=quarantine").count() == total


def test_approx_distinct_within_bounds(spark, sf001):
    got = {r.ad: (r.exact_clicks, r.approx_users) for r in ads.approx_distinct_users_per_ad(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute("""
        WITH t AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM ad_log WHERE rtrim(line, ' ') <> '')
        SELECT f[5], count(*), count(DISTINCT nullif(f[4], '')) FROM t WHERE len(f) >= 5 AND f[5] <> '' GROUP BY 1
    """).fetchall()
    assert len(exact) == len(got)
    for ad, clicks, users in exact:
        assert got[ad][0] == clicks
        approx = got[ad][1]
        assert approx >= 1
        assert abs(approx - users) <= (2 if users < 40 else 0.05 * users)


def test_bernoulli_sample_rate_and_repeatability(spark, sf001):
    n = spark.read.parquet(f"{sf001}/ad_log.parquet").count()
    a = ads.ad_click_sample_bernoulli(spark, sf001, seed=5)
    b = ads.ad_click_sample_bernoulli(spark, sf001, seed=5)
    k = a.count()
    assert abs(k - 0.4 * n) <= 5 * math.sqrt(0.24 * n)
    assert sorted(r.line for r in a.collect()) == sorted(r.line for r in b.collect())


def test_poisson_sample_rate(spark, sf001):
    base = spark.read.parquet(f"{sf001}/ad_log.parquet").select("line")
    n = base.count()
    k = ads.ad_click_sample_poisson(spark, sf001, seed=3).count()
    assert abs(k - 0.5 * n) <= 5 * math.sqrt(0.5 * n)
    # Copies per input row follow Poisson(0.5): share of rows kept at least once ~ 1 - e^-0.5.
    tagged = base.withColumn("rid", F.monotonically_increasing_id())
    copies = tagged.sample(True, 0.5, 3).groupBy("rid").count()
    share = copies.count() / n
    assert abs(share - (1 - math.exp(-0.5))) <= 0.03
