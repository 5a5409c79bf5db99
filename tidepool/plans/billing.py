"""What advertisers pay for: clicks, of which one person's repeated ones are free for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.text import is_digits
from tidepool.plans.audiences import clicks
from tidepool.sources.tables import read_table

DAY_MS = 86_400_000


def charge_period(period_clicks: DataFrame, before: DataFrame | None, pause_ms: int) -> DataFrame:
    """The charged click (``user``, ``ad``, ``ms``) of each user and ad in a period as long as the pause.

    ``before`` holds the charged clicks of the period just before; older ones no longer
    matter.  Two charges cannot lie in one period, so the charge is the first click that
    the pause allows: a minimum, which tasks take among their own rows first.
    """
    if before is not None:
        last = before.withColumnRenamed("ms", "last")
        period_clicks = period_clicks.join(last, ["user", "ad"], "left").where(F.col("last").isNull() | (F.col("ms") >= F.col("last") + pause_ms))
    return period_clicks.groupBy("user", "ad").agg(F.min("ms").alias("ms"))


def charge_clicks(timed: DataFrame, folder: str, pause_ms: int = DAY_MS) -> DataFrame:
    """The charged clicks among ``timed`` (``user``, ``ad``, ``ms``), written to ``folder`` period by period.

    A user's first click on an ad is charged, a later one only at least ``pause_ms`` after
    the last charged one.  Every period that has clicks is one small job after the other, each
    over its own clicks and the charges of the period before.
    """
    spark, schema = timed.sparkSession, "user string, ad string, ms long"
    period = F.floor(F.col("ms") / pause_ms).cast("long")
    timed.select("user", "ad", "ms", period.alias("period")).write.partitionBy("period").parquet(f"{folder}/clicks")
    stored = spark.read.schema(f"{schema}, period long").parquet(f"{folder}/clicks")
    periods = sorted(row.period for row in stored.select("period").distinct().collect())
    charged: dict[int, DataFrame] = {}
    for number in periods:
        path = f"{folder}/charged/{number}"
        own = stored.where(F.col("period") == number).drop("period")
        charge_period(own, charged.get(number - 1), pause_ms).write.parquet(path)
        charged = {number: spark.read.schema(schema).parquet(path)}
    if not periods:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/charged/{number}" for number in periods))


def billable_ad_clicks(spark: SparkSession, data_dir: str, pause_ms: int = DAY_MS) -> DataFrame:
    """Clicks of each ad and UTC day, and how many of them are charged."""
    lines = clicks(read_table(spark, data_dir, "ad_log")).where(is_digits(F.col("ms"), 1, 13))
    timed = lines.select("user", "ad", F.col("ms").cast("long").alias("ms"))
    charged = charge_clicks(timed, fresh_work_dir(spark, "billable-clicks"), pause_ms)
    day = F.date_from_unix_date(F.floor(F.col("ms") / DAY_MS).cast("int")).alias("day")
    paid = charged.groupBy("ad", day).agg(F.count("*").alias("charged"))
    return (timed.groupBy("ad", day).agg(F.count("*").alias("clicks")).join(paid, ["ad", "day"], "left")
            .select("ad", "day", "clicks", F.coalesce("charged", F.lit(0)).alias("charged")))
