"""Data layout: partition ids, per-bucket arrays, coalescing and key placement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, out: str = "partition") -> DataFrame:
    """Tag each row with the index of the partition holding it (no data movement)."""
    return df.withColumn(out, F.spark_partition_id())


def bucket_arrays(df: DataFrame, bucket: Column, value: str, bucket_out: str, count_out: str,
                  values_out: str) -> DataFrame:
    """One row per non-empty bucket with its size and its values sorted (glom).

    Buckets are a column, not the physical layout, so the result is
    reproducible.  Each bucket's array is one row: meant for bounded buckets.
    """
    return (df.withColumn(bucket_out, bucket)
            .groupBy(bucket_out)
            .agg(F.count(F.lit(1)).alias(count_out), F.array_sort(F.collect_list(value)).alias(values_out)))


def compact(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """At most ``n`` partitions: ``coalesce`` merges neighbouring partitions in
    place without a shuffle; ``shuffle=True`` rebalances with one."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_by_key_mod(df: DataFrame, key: str, n: int) -> DataFrame:
    """Place each row in partition ``key mod n`` (integer keys), one shuffle."""
    pid = F.pmod(F.col(key), F.lit(n)).cast("int")
    return df.repartitionById(n, pid)


def partition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Co-locate equal keys in ``n`` hash partitions (Spark's Murmur3 placement)."""
    return df.repartition(n, key)
