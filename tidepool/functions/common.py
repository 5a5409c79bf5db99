"""Small column helpers used across jobs: redelivery dedupe and exact sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact type for summing measured values: wide enough for any reading, with
# six decimals, so sums do not depend on the order rows reach the aggregate.
EXACT_DECIMAL = "decimal(30,6)"


def once_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per value of ``keys``, where rows equal in ``keys`` are
    exact redelivered copies of one record (a broker offset, a sequence number).

    Because copies are identical, this is ``distinct()`` over the columns
    (which include ``keys``): a hash aggregate with map-side combine, cheaper
    than ``dropDuplicates``' sort-based ``first()`` per column, and satisfied
    by any partitioning on a subset of the columns.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"dedupe keys {missing} are not among the columns")
    return df.distinct()


def exact_sum(value: Column | str) -> Column:
    """Sum of a double column computed in decimal, returned as double.

    Floating-point addition is not associative, so a plain double sum changes
    in its last bits with partitioning.  Summing in decimal makes the result
    independent of row order and partial-aggregation layout.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast(EXACT_DECIMAL)).cast("double")


def exact_mean(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(exact_sum(v), F.count(v).cast("double"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c)
