"""Keyed and global aggregates.

All of them are built-in aggregate expressions, so Spark plans a partial
(map-side) aggregate before the shuffle and a final one after it.  A hot key
therefore costs one partial row per task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidepool.functions.common import exact_sum


def _cols(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sum_by_key(df: DataFrame, key: Sequence[str] | str, value: str, out: str = "total",
               exact: bool = False) -> DataFrame:
    """Keyed reduce with addition (and keyed fold from zero 0).  Nulls are skipped."""
    agg = exact_sum(value) if exact else F.sum(value)
    return df.groupBy(*_cols(key)).agg(agg.alias(out))


def count_by_key(df: DataFrame, key: Sequence[str] | str, out: str = "count") -> DataFrame:
    """Rows per key; values are ignored.  A null key is one group."""
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(out))


def count_by_value(df: DataFrame, out: str = "count") -> DataFrame:
    """Frequency of each whole record; nulls group with nulls."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def int_mean_by_key(df: DataFrame, key: Sequence[str] | str, value: str, count_out: str = "n",
                    total_out: str = "total", mean_out: str = "mean") -> DataFrame:
    """Combine to (sum, count) per key, then integer division truncating toward zero."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*_cols(key))
            .agg(F.count(value).alias(count_out), F.sum(value).alias(total_out))
            .withColumn(mean_out, F.expr(f"`{total_out}` div `{count_out}`")))


def bucketed_max_sum(df: DataFrame, key: str, value: str, bucket: Column, zero: float,
                     total_out: str = "total", buckets_out: str = "buckets") -> DataFrame:
    """Two-level aggregate: per (key, bucket) the max floored at ``zero``, then the sum over buckets.

    ``bucket`` is an explicit column standing for a physical partition, so the
    result does not depend on the data layout.
    """
    per_bucket = (df.withColumn("_bucket", bucket)
                  .groupBy(key, "_bucket")
                  .agg(F.greatest(F.lit(zero).cast("double"), F.max(value)).alias("_m")))
    return per_bucket.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias(buckets_out),
        exact_sum("_m").alias(total_out))


def fold_total(df: DataFrame, value: str, zero: int, buckets: int, out: str = "total") -> DataFrame:
    """Global fold whose zero is applied once per bucket and once more at the merge."""
    return df.agg((F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0))
                   + F.lit(zero * (buckets + 1))).cast("long").alias(out))


def group_values(df: DataFrame, key: Sequence[str] | str, value: str, out: str) -> DataFrame:
    """Values per key with duplicates kept, sorted ascending; nulls left out.

    The list of one key is one row, so this is for keys whose value lists are
    bounded (a user's addresses); unbounded groups should be aggregated instead.
    """
    return df.groupBy(*_cols(key)).agg(F.array_sort(F.collect_list(value)).alias(out))


def group_rows(df: DataFrame, key: Column, key_name: str, fields: Sequence[str], sort_by: str,
               members_out: str = "members", rows_out: str = "rows") -> DataFrame:
    """Whole records grouped by a computed key, each group's records sorted by ``sort_by``."""
    rest = [f for f in fields if f != sort_by]
    packed = F.struct(F.col(sort_by), *[F.col(f) for f in rest])
    grouped = (df.withColumn(key_name, key)
               .groupBy(key_name)
               .agg(F.count(F.lit(1)).alias(members_out),
                    F.array_sort(F.collect_list(packed)).alias("_rows")))
    # Re-order struct fields to the caller's field order after sorting by ``sort_by``.
    reorder = F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    return grouped.select(key_name, members_out, reorder.alias(rows_out))


def observed_totals(df: DataFrame, value: str, name: str = "totals") -> tuple[DataFrame, Observation]:
    """Attach a sum and a row count to another pass over ``df`` (an accumulator).

    ``Observation`` metrics are aggregated from successful task attempts only,
    so a retried task does not count twice.  Read ``observation.get`` after an
    action on the returned DataFrame.
    """
    obs = Observation(name)
    observed = df.observe(obs,
                          F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0)).alias("total"),
                          F.count(F.lit(1)).alias("rows"))
    return observed, obs
