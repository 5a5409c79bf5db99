"""Who clicks which ads: overlapping audiences, suggestions from them, and reach by day.

An ad's audience is the set of users who clicked it.  User and ad are the exact text
of their fields; how often a user clicked an ad does not matter here.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.text import is_digits
from tidepool.sources.tables import read_table

# Ads in one block of a user's list; two blocks are paired within one row.
BLOCK_ADS = 256
# Clicks in one group of users, and pairs of like ads in one block, that are scored together.
GROUP_CLICKS, BLOCK_PAIRS = 1_000_000, 1_000_000
# Likenesses and scores that a task holds at once.
HELD_SCORES = 4_000_000
# Registers of a user sketch, as a power of two: estimates stray by about 0.8 %.
SKETCH_BITS = 14


def clicks(lines: DataFrame, line: str = "line") -> DataFrame:
    """``ms`` (text), ``user`` and ``ad`` of every line with at least five fields and non-empty user and ad."""
    parts = F.split(line, " ")
    named = lines.select(F.size(parts).alias("n"), parts[0].alias("ms"), F.get(parts, F.lit(3)).alias("user"), F.get(parts, F.lit(4)).alias("ad"))
    return named.where((F.col("n") >= 5) & (F.col("user") != "") & (F.col("ad") != "")).drop("n")


def shared_audiences(members: DataFrame, block: int = BLOCK_ADS) -> DataFrame:
    """For each two ads with users in common, ``ad_a`` < ``ad_b``, their number; ``members`` has each (user, ad) once.

    Pairs come from each user's list of ads.  A long list is cut into blocks, and each two
    blocks are a row of their own, so that a user who clicked everything is spread over
    tasks.  Pairs are counted where they arise and shuffled as counts.
    """
    sizes = members.groupBy("user").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = members.join(sizes.where("blocks > 1"), "user", "left").withColumn("block", F.pmod(F.xxhash64("ad"), F.coalesce("blocks", F.lit(1))))
    lists = dealt.groupBy("user", "block").agg(F.array_sort(F.collect_list("ad")).alias("ads"))
    left, right = lists.toDF("user", "block_a", "ads_a"), lists.toDF("user", "block_b", "ads_b")
    two = left.join(right, "user").where("block_a <= block_b")
    pairs = (two.select("block_a", "block_b", "ads_b", F.explode("ads_a").alias("x")).select("block_a", "block_b", "x", F.explode("ads_b").alias("y"))
             .where("block_a < block_b or x < y"))
    return pairs.groupBy(F.least("x", "y").alias("ad_a"), F.greatest("x", "y").alias("ad_b")).agg(F.count("*").alias("shared_users"))


def _with_audiences(members: DataFrame) -> DataFrame:
    users = members.groupBy("ad").agg(F.count("*").alias("users"))
    return (shared_audiences(members).join(users.toDF("ad_a", "users_a"), "ad_a").join(users.toDF("ad_b", "users_b"), "ad_b")
            .withColumn("either", F.expr("users_a + users_b - shared_users")))


def related_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two ads that a user clicked both of, with the share of both audiences that is common."""
    pairs = _with_audiences(clicks(read_table(spark, data_dir, "ad_log")).select("user", "ad").distinct())
    return pairs.select("ad_a", "ad_b", "shared_users", "users_a", "users_b", (F.col("shared_users") / F.col("either")).alias("similarity"))


def _best_scores(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that gives each user of ``clicked`` the ``most`` best scored ads among ``alike.other`` not clicked yet."""
    def best(clicked: pa.Table, alike: pa.Table) -> pa.Table:
        ads, others = pc.unique(alike["ad"]), pc.unique(alike["other"])
        others = others.take(pc.sort_indices(others))
        number = lambda column, known: pc.fill_null(pc.index_in(column, value_set=known), len(known)).to_numpy()
        ad = number(alike["ad"], ads)
        by_ad = np.argsort(ad, kind="stable")
        other, likeness = number(alike["other"], others)[by_ad], alike["likeness"].to_numpy()[by_ad]
        first = np.searchsorted(ad[by_ad], np.arange(len(ads) + 2))

        users = clicked["user"].combine_chunks().dictionary_encode()
        user = users.indices.to_numpy()
        by_user = np.argsort(user, kind="stable")
        user, ad, own = user[by_user], number(clicked["ad"], ads)[by_user], number(clicked["ad"], others)[by_user]
        many = first[ad + 1] - first[ad]
        starts = np.flatnonzero(np.diff(user, prepend=-1))
        held = np.cumsum(np.add.reduceat(many, starts) + len(others)) // HELD_SCORES if len(user) else starts
        cuts = [*starts[np.flatnonzero(np.diff(held, prepend=-1))], len(user)]

        found = [(np.empty(0, np.int64),) * 3]
        for a, b in zip(cuts, cuts[1:]):
            n, row = many[a:b], user[a:b] - user[a]
            pairs = np.repeat(first[ad[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            # Whole numbers below 2^53 add up exactly as doubles.
            scores = np.bincount(np.repeat(row.astype(np.int64) * len(others), n) + other[pairs], likeness[pairs], (row[-1] + 1) * len(others)).reshape(row[-1] + 1, -1)
            known = own[a:b] < len(others)
            scores[row[known], own[a:b][known]] = 0
            rows = np.arange(len(scores))
            for _ in range(min(most, len(others))):
                top = scores.argmax(axis=1)  # the first ad of equal ones
                score = scores[rows, top]
                found.append((rows[score > 0] + user[a], top[score > 0], score[score > 0].astype(np.int64)))
                scores[rows, top] = 0
        who, what, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"user": users.dictionary.take(pa.array(who)), "ad": others.take(pa.array(what)), "score": score})
    return best


def recommended_ads(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """For each user the ads not clicked yet whose audiences are most like those of the ads clicked, likeness in millionths.

    A user has a score for nearly every ad, far more than there are clicks, so scores are
    summed where they arise and only the best leave a task.  Users are dealt into groups
    and the ads to suggest into blocks; each group meets each block once.
    """
    folder = fresh_work_dir(spark, "recommended_ads")
    clicks(read_table(spark, data_dir, "ad_log")).select("user", "ad").distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    pairs = _with_audiences(members).select("ad_a", "ad_b", F.expr("1000000 * shared_users div either").alias("likeness")).where("likeness > 0")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    alike = pairs.union(pairs.select("ad_b", "ad_a", "likeness")).toDF("ad", "other", "likeness")

    groups = max(2 * spark.sparkContext.defaultParallelism, math.ceil(members.count() / GROUP_CLICKS))
    blocks = max(1, math.ceil(alike.count() / BLOCK_PAIRS))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    clicked = members.select(dealt("user", groups).alias("group"), each(blocks).alias("block"), "user", "ad")
    likes = alike.select(each(groups).alias("group"), dealt("other", blocks).alias("block"), "ad", "other", "likeness")
    scores = (clicked.groupBy("group", "block").cogroup(likes.groupBy("group", "block"))
              .applyInArrow(_best_scores(most), "user string, ad string, score long"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "ad")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("user").alias("user_id"), "rank", "ad", "score"))


def store_daily_audiences(lines: DataFrame, target_dir: str) -> None:
    """Write each ad's clicks and a mergeable sketch of its users for every UTC day found in ``lines``."""
    dated = clicks(lines).where(is_digits(F.col("ms"), 1, 13))
    day = F.date_from_unix_date(F.floor(F.col("ms").cast("long") / 86_400_000).cast("int"))
    (dated.groupBy("ad", day.alias("day")).agg(F.count("*").alias("clicks"), F.hll_sketch_agg("user", SKETCH_BITS).alias("audience"))
     .write.mode("append").parquet(target_dir))


def reach_by_day(daily: DataFrame) -> DataFrame:
    """Clicks and users of each ad and day, and all its users up to that day, from stored sketches alone.

    A day may have been written in several parts, which merge.
    """
    days = daily.groupBy("ad", "day").agg(F.sum("clicks").alias("clicks"), F.hll_union_agg("audience").alias("audience"))
    so_far = Window.partitionBy("ad").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("ad", "day", "clicks", F.hll_sketch_estimate("audience").alias("users"),
                       F.hll_sketch_estimate(F.hll_union_agg("audience").over(so_far)).alias("reach"))


def ad_reach_by_day(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Each ad's different users on a day and up to it, without reading earlier days' clicks again."""
    target_dir = target_dir or fresh_work_dir(spark, "ad_reach_by_day")
    store_daily_audiences(read_table(spark, data_dir, "ad_log"), target_dir)
    return reach_by_day(spark.read.parquet(target_dir))


RELATED_ADS_SQL = """
WITH m AS (SELECT DISTINCT f[4] AS u, f[5] AS ad FROM (SELECT string_split(line, ' ') AS f FROM ad_log) WHERE len(f) >= 5 AND f[4] <> '' AND f[5] <> ''),
     n AS (SELECT ad, count(*) AS users FROM m GROUP BY ad)
SELECT a.ad AS ad_a, b.ad AS ad_b, count(*) AS shared_users, x.users AS users_a, y.users AS users_b,
       count(*) / (x.users + y.users - count(*)) AS similarity
FROM m a JOIN m b ON a.u = b.u AND a.ad < b.ad JOIN n x ON x.ad = a.ad JOIN n y ON y.ad = b.ad GROUP BY a.ad, b.ad, x.users, y.users
"""
