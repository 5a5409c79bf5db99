"""Login-attempt jobs: failed-login patterns, ordering checks, ingest and grouping.

Raw login rows carry ``event_time`` as text.  An attempt is *usable* when it
has a user and ``event_time`` is 1 to 10 ASCII digits (epoch seconds); copies
share ``seq``.  Event types are compared exactly ("FAIL" is not "fail").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.common import once_per
from tidepool.functions.text import is_digits
from tidepool.operators.aggregates import count_by_value, group_values
from tidepool.operators.lateness import arrival_watermark
from tidepool.operators.ordered import Ordered, ordered_slices
from tidepool.operators.patterns import adjacent_pairs
from tidepool.operators.ranking import top_n_per_group
from tidepool.sources.tables import read_table
from tidepool.streaming.ingest import ingest_with_quarantine

USER, SEQ, SEC = "user_id", "seq", "event_sec"


def usable_flag():
    return F.col(USER).isNotNull() & is_digits(F.col("event_time"), 1, 10)


def usable_logins(logins: DataFrame) -> DataFrame:
    return (once_per(logins.where(usable_flag()), [SEQ])
            .withColumn(SEC, F.col("event_time").cast("long")))


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logins")


def usable_attempts(logins: DataFrame) -> DataFrame:
    """Usable attempts with copies still present (dropped later, inside the
    per-user slice partitioning of the pattern job)."""
    return (logins.where(usable_flag()).select(SEQ, USER, "ip", "event_type", "event_time")
            .withColumn(SEC, F.col("event_time").cast("long")))


def fail_pairs(usable: DataFrame, within_s: int = 10, dedupe: bool = True) -> DataFrame:
    """Two adjacent attempts of one user, both exactly "fail", less than
    ``within_s`` seconds apart (any attempt in between breaks the pair;
    pairs overlap).  One row per match describing the second attempt.
    Copies sharing ``seq`` are dropped on the way."""
    both_fail = (F.col("_prev.event_type") == "fail") & (F.col("event_type") == "fail")
    close = F.col(SEC) - F.col(f"_prev.{SEC}") < F.lit(within_s)
    return adjacent_pairs(usable, USER, SEC, SEQ, [SEC, "event_type", SEQ], both_fail & close, "_prev",
                          dedupe=dedupe, ticks=1)


def login_fail_pairs(spark: SparkSession, data_dir: str, within_s: int = 10) -> DataFrame:
    """Consecutive failed logins of one user within ``within_s`` seconds."""
    pairs = fail_pairs(usable_attempts(_logins(spark, data_dir)), within_s)
    return pairs.select(USER, "ip", "event_type", F.col(f"_prev.{SEQ}").alias("first_seq"),
                        F.col(SEQ).alias("second_seq"))


def takeover_suspects(attempts: DataFrame, within_s: int = 10, min_fails: int = 2) -> DataFrame:
    """Successes that follow at least ``min_fails`` failures in a row, each less than ``within_s`` seconds after the one before.

    An attempt goes on with the run of its predecessor if that failed shortly before.
    Numbering the runs is a running count over slices, so a user under a long attack is
    spread over tasks, and a run becomes one row by plain aggregates.
    """
    ordered = ordered_slices(attempts, [USER], [SEC, SEQ], SEC, dedupe=True, ticks=1).with_neighbours([SEC, "event_type"], "_prev")
    goes_on = (F.col("_prev.event_type") == "fail") & (F.col(SEC) - F.col(f"_prev.{SEC}") < within_s)
    begins = (~F.coalesce(goes_on, F.lit(False))).cast("int")
    runs = Ordered(ordered.df.withColumn("_begins", begins), ordered.keys, ordered.order).with_running("_run", F.col("_begins"), "sum").result()
    success = F.max(F.when(F.col("event_type") == "success", F.struct(SEQ, "ip"))).alias("success")
    return (runs.groupBy(USER, "_run").agg(success, F.min_by(SEQ, F.struct(SEC, SEQ)).alias("first_fail_seq"),
                                           F.count_if(F.col("event_type") == "fail").alias("fails"))
            .where(F.col("success").isNotNull() & (F.col("fails") >= min_fails))
            .select(USER, F.col(f"success.{SEQ}").alias("success_seq"), "success.ip", "first_fail_seq", "fails"))


def login_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts probably broken into: a success straight after a rapid run of failures."""
    return takeover_suspects(usable_attempts(_logins(spark, data_dir)))


def top_fail_pair_users_daily(spark: SparkSession, data_dir: str, within_s: int = 10, n: int = 5) -> DataFrame:
    """Per UTC day, the users with the most rapid failed-login pairs."""
    pairs = fail_pairs(usable_attempts(_logins(spark, data_dir)), within_s)
    daily = (pairs.withColumn("day", F.date_from_unix_date(F.floor(F.col(SEC) / F.lit(86_400)).cast("int")))
             .groupBy("day", USER).agg(F.count(F.lit(1)).alias("pairs")))
    return top_n_per_group(daily, "day", "pairs", USER, n).select("day", "rank", USER, "pairs")


def ascending_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts whose event time is behind the greatest time seen earlier in arrival order."""
    usable = (_logins(spark, data_dir).where(usable_flag())
              .select(SEQ, USER, F.col("event_time").cast("long").alias(SEC),
                      F.unix_micros("arrived_at").alias("_arrival")))
    flagged = arrival_watermark(usable, "_arrival", SEQ, SEC, F.col(SEC), 0, out="max_before_sec")
    return flagged.where("is_late").select(SEQ, USER, SEC, "max_before_sec")


def duplicate_login_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each whole login record occurs (redelivered copies)."""
    return count_by_value(_logins(spark, data_dir), out="copies")


def ips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The addresses each user logged in from, one entry per record, sorted."""
    rows = once_per(_logins(spark, data_dir).select(SEQ, USER, "ip"), [SEQ]).where(F.col(USER).isNotNull())
    return group_values(rows, USER, "ip", "ips")


def typed_logins(raw: DataFrame) -> DataFrame:
    return raw.select(SEQ, USER, "ip", "event_type",
                      F.timestamp_seconds(F.col("event_time").cast("long")).alias("event_time"),
                      "arrived_at")


def logins_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream raw logins into a typed table plus a quarantine; restart-safe.

    Runs the ingest stream over all available input, then returns the typed
    table read back.  Re-running with the same ``target_dir`` resumes from the
    checkpoint and appends nothing twice.
    """
    target_dir = target_dir or fresh_work_dir(spark, "logins_ingest")
    schema = _logins(spark, data_dir).schema
    valid_dir, _ = ingest_with_quarantine(
        spark, data_dir, "logins", schema, target_dir, valid=usable_flag(), typed=typed_logins,
        dedupe=[SEQ], partition_by=None)
    return spark.read.parquet(valid_dir).select(SEQ, USER, "ip", "event_type", "event_time", "arrived_at")


# ---------------------------------------------------------------------------
# DuckDB statements stating what the exact jobs return, over views named after the tables.

_USABLE = """(SELECT DISTINCT seq, user_id, ip, event_type, event_time, arrived_at,
                     CAST(event_time AS BIGINT) AS es
              FROM logins WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]{1,10}'))"""
_PAIRS = f"""(SELECT * FROM (
    SELECT *, lag(event_type) OVER w AS pt, lag(es) OVER w AS ps, lag(seq) OVER w AS pq
    FROM {_USABLE} WINDOW w AS (PARTITION BY user_id ORDER BY es, seq))
  WHERE event_type = 'fail' AND pt = 'fail' AND es - ps < 10)"""

LOGIN_FAIL_PAIRS_SQL = f"SELECT user_id, ip, event_type, pq AS first_seq, seq AS second_seq FROM {_PAIRS}"

TOP_FAIL_PAIR_USERS_DAILY_SQL = f"""
WITH c AS (SELECT DATE '1970-01-01' + CAST(es // 86400 AS INTEGER) AS day, user_id, count(*) AS pairs
           FROM {_PAIRS} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY pairs DESC, user_id ASC) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, user_id, pairs FROM r WHERE rk <= 5
"""

ASCENDING_ORDER_VIOLATIONS_SQL = f"""
WITH w AS (SELECT *, max(es) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
           FROM {_USABLE})
SELECT seq, user_id, es AS event_sec, mb AS max_before_sec FROM w WHERE es < mb
"""

DUPLICATE_LOGIN_RECORDS_SQL = """
SELECT seq, user_id, ip, event_type, event_time, arrived_at, count(*) AS copies FROM logins GROUP BY ALL
"""

IPS_PER_USER_SQL = """
SELECT user_id, coalesce(list_sort(list(ip) FILTER (WHERE ip IS NOT NULL)), []::VARCHAR[]) AS ips
FROM (SELECT DISTINCT * FROM logins) WHERE user_id IS NOT NULL GROUP BY user_id
"""

LOGINS_INGEST_SQL = f"""
SELECT seq, user_id, ip, event_type, to_timestamp(es) AS event_time, arrived_at FROM {_USABLE}
"""
