"""Watermarks and late data on tables.

A watermark in arrival order is a prefix maximum: for each row, the greatest
event time among rows that arrived *before* it, minus a delay.  The prefix is
stream-wide (not per key), so it is computed over arrival-time slices of the
whole stream (``operators.ordered``): an in-slice running max plus the max of
all earlier slices.  No single task ever holds the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import ordered_slices


def arrival_watermark(df: DataFrame, arrival: str, seq: str, event: str, advances: Column,
                      delay: int, dedupe: bool = True, out: str = "watermark_ms", ticks: int = 1_000_000) -> DataFrame:
    """Add ``out`` (greatest earlier ``advances`` value minus ``delay``, null
    before any) and ``is_late`` (``event < watermark``, strictly).

    ``arrival`` is a numeric arrival-time column of ``ticks`` units a second;
    ties are broken by ``seq``.
    ``advances`` is the event time of rows that move the watermark (null for
    rows that do not, as with a punctuated marker).
    """
    rows = df.withColumn("_adv", advances)
    o = ordered_slices(rows, [], [arrival, seq], arrival, dedupe, ticks)
    o = o.with_running("_max_before", F.col("_adv"), "max", include_current=False)
    return (o.result()
            .withColumn(out, F.col("_max_before") - F.lit(delay))
            .withColumn("is_late", F.coalesce(F.col(event) < F.col(out), F.lit(False)))
            .drop("_adv", "_max_before"))
