"""User-function surface: partition maps, named aggregates, mergeable aggregates,
table functions and per-window functions.

Built-in expressions remain the default everywhere.  These wrappers are for
logic that has no built-in form, and they keep data in Arrow batches:

* ``map_partitions`` - iterator of Arrow record batches in, batches out
  (``mapInArrow``), no per-row Python.
* ``register_mean_aggregate`` - a named aggregate callable from SQL.  Pandas
  aggregate functions get no partial aggregation from Spark, so the
  registered function is the *merge + finish* step over per-partition
  buffers that built-in aggregates computed map-side.
* ``MergeableAggregate`` - zero / reduce / merge / finish as built-in buffer
  aggregates plus a finishing expression; Spark does the reduce map-side and
  the merge after the shuffle.
* ``table_function`` - a Python UDTF applied with a lateral join.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def map_partitions(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow record batch of every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def register_mean_aggregate(spark: SparkSession, name: str) -> None:
    """Register ``name(sum_buffer, count_buffer) -> double`` for SQL.

    Merges partial (sum, count) buffers and finishes with the division; null
    when no value was counted.
    """

    @F.pandas_udf("double")
    def merge_mean(sums: pd.Series, counts: pd.Series) -> float:
        total = counts.fillna(0).sum()
        if total == 0:
            return None
        return float(int(sums.fillna(0).sum())) / float(total)

    spark.udf.register(name, merge_mean)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate given as named buffers and a finishing expression.

    ``buffers`` maps buffer names to built-in aggregate columns (their zero,
    reduce and merge are Spark's); ``finish`` turns the buffer columns into the
    result.  Example, the mean: ``{"s": sum(v), "c": count(v)}`` and
    ``lambda b: try_divide(b["s"], b["c"])``.
    """

    buffers: dict[str, Column]
    finish: Callable[[dict[str, Column]], Column]

    def apply(self, df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
        grouped = df.groupBy(*keys).agg(*[c.alias(f"_b_{n}") for n, c in self.buffers.items()])
        result = self.finish({n: F.col(f"_b_{n}") for n in self.buffers})
        return grouped.select(*keys, result.alias(out))


def mean_aggregate(value: str) -> MergeableAggregate:
    return MergeableAggregate(
        {"s": F.sum(F.col(value).cast("double")), "c": F.count(value)},
        lambda b: F.try_divide(b["s"], b["c"].cast("double")))


def table_function(df: DataFrame, udtf, name: str, args: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Apply a Python UDTF to every row through a SQL lateral join.

    ``udtf`` is a class decorated with ``pyspark.sql.functions.udtf``; it is
    registered as ``name`` and called with the ``args`` columns of each row.
    Output: the ``keep`` columns of the row beside each row the UDTF yields.
    """
    spark = df.sparkSession
    spark.udtf.register(name, udtf)
    view = f"_rows_{name}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    kept = "".join(f"s.`{k}`, " for k in keep)
    call = ", ".join(f"s.`{a}`" for a in args)
    return spark.sql(f"SELECT {kept}t.* FROM {view} s, LATERAL {name}({call}) t")
