"""Lookups and equi-joins against dimension tables.

Dimension tables here (a sensor registry) are one row per entity after
``latest_version``; their size grows with the number of entities, not with
the fact stream.  Joins are left to Spark's planner: with adaptive execution
a side whose *measured* size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
is broadcast, otherwise a sort-merge join runs and AQE splits skewed
partitions of the fact side.  Nothing is force-broadcast without that check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(dim: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` tuple.

    The tuple compares field by field with nulls lowest (Spark struct order),
    e.g. ``["updated_ms", "site", "model"]``: newest version, ties to the
    greatest site, then model.  ``max_by`` is a partial aggregate, so a key
    with many versions is combined map-side.
    """
    packed = F.struct(*[F.col(f) for f in fields])
    order_key = F.struct(*[F.col(c) for c in order])
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(packed, order_key).alias("_v"))
            .select(key, *[F.col("_v")[f].alias(f) for f in fields]))


def lookup(facts: DataFrame, dim: DataFrame, key: str, matched: str = "matched") -> DataFrame:
    """Exactly one output row per fact row: the dimension's columns when its
    key matches (null keys never match) and a ``matched`` flag."""
    tagged = dim.withColumn(matched, F.lit(True))
    out = facts.join(tagged, [key], "left")
    return out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False)))


def inner_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Plain shuffled (or AQE-broadcast) inner equi-join; nulls never match."""
    return left.join(right, key if isinstance(key, str) else list(key), "inner")


def with_key(df: DataFrame, key: Column, name: str) -> DataFrame:
    return df.withColumn(name, key)
