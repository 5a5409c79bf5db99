"""Ordered per-key operators that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; with one sensor or user holding a third of a 100 TB stream that task
never finishes.  Here the timeline is cut into *slices* of a fixed duration:

1. ``ordered_slices`` derives a row's slice from its own time and hash-partitions
   the rows by (key, slice), the only shuffle of the rows.  Redelivered copies
   are dropped inside that same partitioning.
2. Work inside a slice is an ordinary window over (key, slice).
3. What a slice needs from the others (the neighbouring row, a running sum or
   max) comes from a per-slice summary table - one row per slice, so small -
   prefixed over the key's slices and joined back on (key, slice).

The result equals a single window over the whole key, row for row.  The duration
need only keep one key's rows of that time within a task; as it does not follow
from the data, a reading with a wrong clock gets a slice of its own and leaves the
others as they are.  Without keys (a stream-wide order, e.g. a watermark) the slices
split the whole stream and are shorter.  Rows must have non-null keys and order
columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
SLICE_SECONDS_CONF = "tidepool.ordered.sliceSeconds"
KEY_SLICE_SECONDS, STREAM_SLICE_SECONDS = 3600, 60
# Rows that a task is to hold; more rows make more tasks, not larger ones.
TASK_ROWS = 500_000


class Ordered:
    """Rows of ``df`` sliced per key and ordered by ``order`` within each key."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.df = df
        self.keys = list(keys)
        self.order = list(order)

    # -- windows -----------------------------------------------------------
    def _in_slice(self) -> Window:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def _over_slices(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _join_back(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        return df.join(per_slice, [*self.keys, SLICE], "left")

    # -- neighbours --------------------------------------------------------
    def with_neighbours(self, fields: Sequence[str], previous: str, following: str | None = None) -> "Ordered":
        """Add struct column ``previous`` holding ``fields`` of the key's row before
        this one, and ``following`` with those of the row after it if a name is
        given; null where the key has no such row."""
        packed = F.struct(*[F.col(f) for f in fields])
        order_key = F.struct(*[F.col(c) for c in self.order])
        rows, slices = self._in_slice(), self._over_slices()
        near = {previous: F.lag(packed).over(rows)}
        edges = [F.max_by(packed, order_key).alias("_last")]
        carried = [F.lag("_last").over(slices).alias(f"_carried{previous}")]
        if following:
            near[following] = F.lead(packed).over(rows)
            edges.append(F.min_by(packed, order_key).alias("_first"))
            carried.append(F.lead("_first").over(slices).alias(f"_carried{following}"))
        per_slice = self.df.groupBy(*self.keys, SLICE).agg(*edges).select(*self.keys, SLICE, *carried)
        df = self._join_back(self.df.withColumns(near), per_slice)
        df = df.withColumns({out: F.coalesce(out, f"_carried{out}") for out in near})
        return Ordered(df.drop(*(f"_carried{out}" for out in near)), self.keys, self.order)

    # -- running aggregates ------------------------------------------------
    def with_running(self, out: str, value: Column, kind: str = "sum",
                     include_current: bool = True) -> "Ordered":
        """Running ``sum`` / ``max`` / ``count`` of ``value`` over the key's
        rows up to this one (or strictly before it)."""
        w = self._in_slice().rowsBetween(Window.unboundedPreceding,
                                         Window.currentRow if include_current else -1)
        funcs = {"sum": F.sum, "max": F.max, "count": F.count}
        fn = funcs[kind]
        inner = fn(value).over(w)
        totals = self.df.groupBy(*self.keys, SLICE).agg(fn(value).alias("_t"))
        ws = self._over_slices().rowsBetween(Window.unboundedPreceding, -1)
        outer_fn = F.max if kind == "max" else F.sum
        carried = totals.select(*self.keys, SLICE, outer_fn("_t").over(ws).alias("_before"))
        df = self._join_back(self.df.withColumn("_inner", inner), carried)
        if kind == "max":
            combined = F.greatest(F.col("_inner"), F.col("_before"))
        else:
            combined = F.when(F.col("_inner").isNull() & F.col("_before").isNull(), F.lit(None)) \
                .otherwise(F.coalesce(F.col("_inner"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0)))
            if kind == "count":
                combined = F.coalesce(combined, F.lit(0)).cast("long")
        df = df.withColumn(out, combined).drop("_inner", "_before")
        return Ordered(df, self.keys, self.order)

    def result(self) -> DataFrame:
        return self.df.drop(SLICE)


def ordered_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                   dedupe: bool = False, ticks: int = 1000) -> Ordered:
    """Slice ``df`` per key along the whole-number column ``ts`` (see module doc).

    ``order`` lists the columns giving the total order within a key (``ts``
    first, then tie-breakers such as a sequence number).  ``dedupe`` removes
    exact copies of a row after slicing.  ``ticks`` is the number of units of ``ts``
    in a second.
    """
    default = KEY_SLICE_SECONDS if keys else STREAM_SLICE_SECONDS
    seconds = float(df.sparkSession.conf.get(SLICE_SECONDS_CONF, str(default)))
    width = F.lit(max(1, round(seconds * ticks))).cast("long")
    # A given number of partitions is kept; otherwise Spark merges them by their compressed size, a small part of what a task holds.
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))
    # A slice is named by its first tick.
    sliced = df.withColumn(SLICE, F.col(ts) - F.pmod(F.col(ts), width)).repartition(tasks, *keys, SLICE)
    # Copies share their key and time, hence their slice: no shuffle of their own.
    return Ordered(sliced.distinct() if dedupe else sliced, keys, order)
