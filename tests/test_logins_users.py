from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.sources.json_lines import parse_objects, quarantine
from tests.support import assert_same, duck
from tidepool.operators import layout
from tidepool.operators.aggregates import fold_total
from tidepool.plans import logins as lg
from tidepool.plans import users as us
from tidepool.sources.jdbc import range_bounds, range_read

PAIRS = [
    (lg.login_fail_pairs, lg.LOGIN_FAIL_PAIRS_SQL),
    (lg.top_fail_pair_users_daily, lg.TOP_FAIL_PAIR_USERS_DAILY_SQL),
    (lg.ascending_order_violations, lg.ASCENDING_ORDER_VIOLATIONS_SQL),
    (lg.duplicate_login_records, lg.DUPLICATE_LOGIN_RECORDS_SQL),
    (lg.ips_per_user, lg.IPS_PER_USER_SQL),
    (lg.logins_ingest, lg.LOGINS_INGEST_SQL),
    (us.users_partition_arrays, us.USERS_PARTITION_ARRAYS_SQL),
    (us.users_compacted, us.USERS_COMPACTED_SQL),
    (us.users_partitioned_by_id, us.USERS_PARTITIONED_BY_ID_SQL),
    (us.typed_user_records, us.TYPED_USER_RECORDS_SQL),
    (us.users_by_age_band, us.USERS_BY_AGE_BAND_SQL),
    (us.age_fold_total, us.AGE_FOLD_TOTAL_SQL),
    (us.age_total_observed, us.AGE_TOTAL_OBSERVED_SQL),
    (us.doubled_ages, us.DOUBLED_AGES_SQL),
    (us.sql_mean_age, us.SQL_MEAN_AGE_SQL),
    (us.jdbc_range_read, us.JDBC_RANGE_READ_SQL),
    (us.json_person_records, us.JSON_PERSON_RECORDS_SQL),
    (us.json_mean_age, us.JSON_MEAN_AGE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, request, folder, fn, sql):
    data = request.getfixturevalue(folder)
    assert_same(fn(spark, data), duck(data), sql)


def test_fail_pair_fixtures(spark):
    rows = [(10, "ana", "10.7.0.5", "fail", "5000"), (11, "ben", "10.7.0.9", "fail", "5001"),
            (12, "ana", "10.7.0.6", "fail", "5004"), (13, "ben", "10.7.0.9", "success", "5006"),
            (14, "ana", "10.7.0.5", "fail", "5009"), (15, "ben", "10.7.0.8", "fail", "5007")]
    df = spark.createDataFrame(rows, "seq long, user_id string, ip string, event_type string, event_time string")
    got = lg.fail_pairs(lg.usable_logins(df)).select("user_id", "ip", "event_type").collect()
    assert sorted(tuple(r) for r in got) == [("ana", "10.7.0.5", "fail"), ("ana", "10.7.0.6", "fail")]
    rows = [(0, "1", "a", "fail", "0"), (1, "1", "a", "success", "1"), (2, "1", "a", "fail", "2"),
            (3, "1", "a", "fail", "12")]
    df = spark.createDataFrame(rows, "seq long, user_id string, ip string, event_type string, event_time string")
    assert lg.fail_pairs(lg.usable_logins(df)).count() == 0


def test_partition_placement(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "id long")
    placed = layout.with_partition_id(layout.partition_by_key_mod(df, "id", 2), "p")
    assert sorted((r.id, r.p) for r in placed.collect()) == [(1, 1), (2, 0), (3, 1), (4, 0)]
    assert placed.rdd.getNumPartitions() == 2


def test_compaction_has_no_shuffle(spark, sf001):
    df = us.users_compacted(spark, sf001)
    assert df.rdd.getNumPartitions() <= 3
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_partition_ids_cover_all_rows(spark, sf001):
    df = us.users_with_partition_id(spark, sf001)
    rows = df.collect()
    assert len(rows) == len({r.id for r in rows}) == spark.read.parquet(f"{sf001}/users.parquet").count()
    assert {r.partition for r in rows} <= set(range(4))


def test_fold_fixture(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "age int")
    assert fold_total(df, "age", 10, 2).first().total == 85


def test_range_read_bounds_and_count(spark):
    assert range_bounds(3, 5, 3) == [(3, 3), (4, 4), (5, 5)]
    df = spark.createDataFrame([(i, f"n{i}") for i in range(1, 11)], "id long, name string")
    out, obs = range_read(df, "id", 3, 5, 3, ["id", "name"])
    assert sorted(r.id for r in out.collect()) == [3, 4, 5]
    assert obs.get["rows"] == 3


def test_ingest_restart_adds_nothing(spark, odd, scratch):
    first = lg.logins_ingest(spark, odd, target_dir=scratch).count()
    again = lg.logins_ingest(spark, odd, target_dir=scratch).count()
    assert first == again > 0
    raw = spark.read.parquet(f"{odd}/logins.parquet")
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert first + quarantined == raw.select("seq").distinct().count()


def test_json_quarantine_law(spark, odd):
    from tidepool.sources.json_lines import parse_objects
    lines = spark.read.parquet(f"{odd}/person_json.parquet")
    parsed = parse_objects(lines, "line", {"name": "string", "age": "bigint"})
    nonblank = lines.where(F.trim("line") != "").count()
    assert parsed.count() == nonblank
    assert parsed.where(~F.col("_is_object")).count() > 0


def test_text_after_a_json_object_is_no_record(spark):
    lines = ['{"name": "a", "age": 1}', '{"name": "a"}junk', '{"name": "a"}{"name": "b"}', '{"name": "a"},{"name": "b"}', '{"a": 1}][{}']
    parsed = parse_objects(spark.createDataFrame([(x,) for x in lines], "line string"), "line", {"name": "string"})
    assert [r.line for r in parsed.where("_is_object").collect()] == lines[:1]
    assert quarantine(parsed, "line").count() == 4


def test_mean_age_of_no_users_is_null(spark, odd, scratch):
    spark.read.parquet(f"{odd}/users.parquet").limit(0).write.parquet(f"{scratch}/users.parquet")
    assert [r.mean_age for r in us.sql_mean_age(spark, scratch).collect()] == [None]
