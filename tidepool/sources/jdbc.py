"""Relational database I/O over JDBC.

Reads split an id range into parallel range queries; writes append rows
with batched inserts, one connection per partition.  Connection settings are
always parameters.  The driver jar for the target database must be on the
Spark classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def range_bounds(lo: int, hi: int, n: int) -> list[tuple[int, int]]:
    """Split ``[lo, hi]`` (inclusive) into ``n`` contiguous inclusive ranges."""
    n = max(1, min(n, hi - lo + 1)) if hi >= lo else 1
    width, extra = divmod(hi - lo + 1, n) if hi >= lo else (0, 0)
    bounds, start = [], lo
    for i in range(n):
        end = start + width - 1 + (1 if i < extra else 0)
        bounds.append((start, end))
        start = end + 1
    return bounds


def range_predicates(column: str, lo: int, hi: int, n: int) -> list[str]:
    """SQL predicates for ``n`` parallel range reads covering exactly ``[lo, hi]``."""
    return [f"{column} >= {a} AND {column} <= {b}" for a, b in range_bounds(lo, hi, n)]


def read_jdbc_range(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int, n: int,
                    properties: dict[str, str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``table`` with ``lo <= column <= hi`` read as ``n`` parallel range queries.

    Each partition's predicate is sent to the database, so rows outside the
    range are never transferred (Spark's ``lowerBound``/``upperBound`` alone
    only shape partitions and do not filter).
    """
    df = spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, n), properties=properties)
    return df.select(*columns) if columns else df


def range_read(table: DataFrame, column: str, lo: int, hi: int, n: int,
               columns: Sequence[str]) -> tuple[DataFrame, Observation]:
    """The same split over a table already readable by Spark: ``n`` filtered
    scans (each predicate pushed into the scan) unioned, with a row-count
    observation filled when the result is consumed."""
    parts = [table.where(F.expr(p)).select(*columns) for p in range_predicates(column, lo, hi, n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    obs = Observation("range_read")
    return out.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000,
               num_partitions: int | None = None) -> None:
    """Append ``df`` with plain batched INSERTs (no upsert), one connection per partition.

    ``num_partitions`` caps concurrent connections by coalescing first.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode="append", properties=props)
