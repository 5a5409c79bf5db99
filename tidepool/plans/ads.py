"""Ad click-log jobs.

The click log is one text line per click: ``epoch_ms province city user ad``,
space separated.  The flagship ranks the most clicked ads of each province.

Plan shape of the flagship: Parquet/text scan -> parse (codegen'd split) ->
partial hash aggregate per (province, ad) -> shuffle on (province, ad) ->
final aggregate -> shuffle on province -> ``WindowGroupLimit`` + window.
The hot province only costs one partial row per task and ad before the first
shuffle; the ranking input is bounded by provinces x ads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.text import field, is_digits, split_exact
from tidepool.operators.aggregates import sum_by_key
from tidepool.operators.ranking import top_n_per_group
from tidepool.sources.tables import read_table

BAD = "-1"
# The last millisecond of the year 9999; later click times are no timestamps.
LAST_MS = 253_402_300_799_999
DAY_MS = 86_400_000


def parse_ad_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each line -> (line, province, ad, weight); malformed lines go to ("-1", "-1", 0).

    A line is well formed when it has at least five fields and fields 1
    (province) and 4 (ad) are non-empty.  Fields keep their exact text.
    """
    fields = split_exact(F.col(line))
    province, ad = field(fields, 1), field(fields, 4)
    ok = F.coalesce((F.size(fields) >= 5) & (province != "") & (ad != ""), F.lit(False))
    return lines.select(
        F.col(line).alias("line"),
        F.when(ok, province).otherwise(F.lit(BAD)).alias("province"),
        F.when(ok, ad).otherwise(F.lit(BAD)).alias("ad"),
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("weight"))


def top_ads(parsed: DataFrame, n: int = 3) -> DataFrame:
    clicks = sum_by_key(parsed, ["province", "ad"], "weight", out="clicks")
    clicks = clicks.withColumn("clicks", F.col("clicks").cast("long"))
    return top_n_per_group(clicks, "province", "clicks", "ad", n).select(
        "province", "rank", "ad", "clicks")


def top_ads_by_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Three most clicked ads per province; malformed lines form the ("-1", "-1") bucket."""
    return top_ads(parse_ad_log(read_table(spark, data_dir, "ad_log")), n)


def ad_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed row per raw line, repeated lines included."""
    return parse_ad_log(read_table(spark, data_dir, "ad_log"))


def hourly_top_ads(lines: DataFrame, n: int = 3, line: str = "line") -> DataFrame:
    fields = split_exact(F.col(line))
    ms, province, ad = field(fields, 0), field(fields, 1), field(fields, 4)
    usable = (F.size(fields) >= 5) & is_digits(ms) & (ms.try_cast("long") <= LAST_MS) & (province != "") & (ad != "")
    hour_ms = F.floor(ms.try_cast("long") / F.lit(3_600_000)) * F.lit(3_600_000)
    clicks = (lines.where(F.coalesce(usable, F.lit(False)))
              .select(F.timestamp_millis(hour_ms.cast("long")).alias("window_start"),
                      province.alias("province"), ad.alias("ad"))
              .groupBy("window_start", "province", "ad")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return top_n_per_group(clicks, ["window_start", "province"], "clicks", "ad", n).select(
        "window_start", "province", "rank", "ad", "clicks")


def hourly_top_ads_by_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Three most clicked ads per province in each UTC hour of click time; times after the year 9999 are skipped."""
    return hourly_top_ads(read_table(spark, data_dir, "ad_log"), n)


def approx_distinct_users(lines: DataFrame, rsd: float = 0.01, line: str = "line") -> DataFrame:
    """Exact clicks and HyperLogLog++ distinct users per ad, at least 1.

    ``approx_count_distinct`` keeps a fixed-size sketch per ad (about
    ``(1.106 / rsd) ** 2`` registers) and merges sketches across partitions, so
    memory does not grow with the number of users.
    """
    fields = split_exact(F.col(line))
    user, ad = field(fields, 3), field(fields, 4)
    usable = F.coalesce((F.size(fields) >= 5) & (ad != ""), F.lit(False))
    return (lines.where(usable)
            .select(ad.alias("ad"), F.when(user != "", user).alias("user"))
            .groupBy("ad")
            .agg(F.count(F.lit(1)).alias("exact_clicks"),
                 F.greatest(F.approx_count_distinct("user", rsd), F.lit(1)).alias("approx_users")))


def approx_distinct_users_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_users(read_table(spark, data_dir, "ad_log"))


def ad_click_sample_bernoulli(spark: SparkSession, data_dir: str, fraction: float = 0.4,
                              seed: int = 17) -> DataFrame:
    """Sample without replacement: each line kept independently with ``fraction``.

    Spark samples each partition with a generator seeded from ``seed`` and the
    partition index, so the same seed over the same input files repeats.
    """
    return read_table(spark, data_dir, "ad_log").select("line").sample(False, fraction, seed)


def ad_click_sample_poisson(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                            seed: int = 1) -> DataFrame:
    """Sample with replacement: each line appears Poisson(``fraction``) times."""
    return read_table(spark, data_dir, "ad_log").select("line").sample(True, fraction, seed)


# ---------------------------------------------------------------------------
# Ingest: valid clicks to a date-partitioned table, every other line to quarantine.

CLICK_LINE = r"^[0-9]{1,18}( [0-9]{1,18}){4}\z"


def classify_clicks(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed click columns plus ``outcome`` ('valid' / 'quarantine') for every line.

    A line whose time lies after the year 9999 has no timestamp and goes to quarantine.
    """
    parts = F.split(F.col(line), " ", -1)
    ms = F.get(parts, F.lit(0)).try_cast("long")
    valid = F.coalesce(F.col(line).rlike(CLICK_LINE) & (ms <= LAST_MS), F.lit(False))

    def num(i: int, typ: str):
        return F.when(valid, parts[i].try_cast(typ))

    click_time = F.when(valid, F.timestamp_millis(ms))
    return lines.select(
        F.col(line).alias("line"),
        click_time.alias("click_time"),
        num(1, "int").alias("province"), num(2, "int").alias("city"),
        num(3, "long").alias("user_num"), num(4, "int").alias("ad"),
        F.when(valid, F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))).alias("click_date"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"))


def ingest_clicks(lines: DataFrame, target_dir: str) -> tuple[str, str]:
    """Write every line once: valid clicks under ``outcome=valid`` partitioned by
    UTC click date, bad lines with their text under ``outcome=quarantine``.

    One scan, one write job; each line lands in exactly one partition.
    Returns the (clicks, quarantine) folder paths.
    """
    (classify_clicks(lines)
     .write.mode("errorifexists")
     .partitionBy("outcome", "click_date")
     .parquet(target_dir))
    return f"{target_dir}/outcome=valid", f"{target_dir}/outcome=quarantine"


def ad_clicks_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate click lines into a typed table; returns the clicks table read back."""
    target_dir = target_dir or fresh_work_dir(spark, "ad_clicks_ingest")
    lines = read_table(spark, data_dir, "ad_log")
    ingest_clicks(lines, target_dir)
    # With its schema, the table can be read even if no line was valid.
    return (spark.read.schema(classify_clicks(lines).schema).parquet(target_dir).where("outcome = 'valid'")
            .select("click_time", "province", "city", "user_num", "ad"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the exact jobs return, over views named
# after the tables.

_AD_FIELDS_SQL = """
  SELECT line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM ad_log"""

AD_LOG_PARSE_SQL = f"""
WITH t AS ({_AD_FIELDS_SQL}),
ok AS (SELECT line, f, coalesce(len(f) >= 5 AND f[2] <> '' AND f[5] <> '', false) AS good FROM t)
SELECT line,
       CASE WHEN good THEN f[2] ELSE '-1' END AS province,
       CASE WHEN good THEN f[5] ELSE '-1' END AS ad,
       CAST(CASE WHEN good THEN 1 ELSE 0 END AS INTEGER) AS weight
FROM ok
"""

TOP_ADS_BY_PROVINCE_SQL = f"""
WITH p AS ({AD_LOG_PARSE_SQL}),
c AS (SELECT province, ad, CAST(sum(weight) AS BIGINT) AS clicks FROM p GROUP BY province, ad),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad ASC) AS INTEGER) AS rank
      FROM c)
SELECT province, rank, ad, clicks FROM r WHERE rank <= 3
"""

HOURLY_TOP_ADS_BY_PROVINCE_SQL = f"""
WITH t AS ({_AD_FIELDS_SQL}),
u AS (SELECT to_timestamp((CAST(f[1] AS BIGINT) // 3600000) * 3600) AS window_start,
             f[2] AS province, f[5] AS ad
      FROM t
      WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND f[2] <> '' AND f[5] <> ''),
c AS (SELECT window_start, province, ad, count(*) AS clicks FROM u GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start, province ORDER BY clicks DESC, ad ASC)
                     AS INTEGER) AS rank FROM c)
SELECT window_start, province, rank, ad, clicks FROM r WHERE rank <= 3
"""

AD_CLICKS_INGEST_SQL = """
SELECT to_timestamp(0) + to_milliseconds(CAST(f[1] AS BIGINT)) AS click_time,
       CAST(f[2] AS INTEGER) AS province, CAST(f[3] AS INTEGER) AS city,
       CAST(f[4] AS BIGINT) AS user_num, CAST(f[5] AS INTEGER) AS ad
FROM (SELECT string_split(line, ' ') AS f FROM ad_log
      WHERE regexp_full_match(line, '[0-9]{1,18}( [0-9]{1,18}){4}'))
"""
