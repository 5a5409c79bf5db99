"""Event-time windows, one expression for tables and streams.

``F.window`` gives epoch-aligned ``[start, end)`` windows.  A tumbling window
is a pure projection (no row expansion); a sliding window with
``length = k * slide`` expands each row into ``k`` windows.  Aggregates are
built-ins, so each window is partially aggregated before the shuffle and, on
a stream, kept as one state row per key and window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_agg(df: DataFrame, keys: Sequence[str], ts: Column, length: str, slide: str | None,
               aggs: Sequence[Column], watermark: str | None = None, ts_name: str = "_event_time") -> DataFrame:
    """Aggregate per key and window; adds ``window_start`` and ``window_end``.

    ``watermark`` (e.g. ``"5 seconds"``) is applied on a stream so windows
    close and their state is dropped once the watermark passes their end.
    """
    timed = df.withColumn(ts_name, ts)
    if watermark is not None:
        timed = timed.withWatermark(ts_name, watermark)
    win = F.window(ts_name, length, slide) if slide else F.window(ts_name, length)
    out = timed.groupBy(win.alias("_w"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "_w"]
    return out.select(*rest, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))


def tumbling_agg(df: DataFrame, keys: Sequence[str], ts: Column, size: str, aggs: Sequence[Column],
                 watermark: str | None = None) -> DataFrame:
    return window_agg(df, keys, ts, size, None, aggs, watermark)


def apply_to_windows(df: DataFrame, keys: Sequence[str], ts: Column, size: str, order: Sequence[str], value: str,
                     rules: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Let callers' own rules see all rows of a window together.

    Each rule gets a key's rows of one window as an array of structs, with the ``order``
    columns and ``value``, sorted by ``order``, and its result is a column under the rule's
    name.  Rules are column expressions, so they run inside the JVM.  One array holds one
    key's rows of one window; choose ``size`` so that these fit a task.
    """
    rows = F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("value")))).alias("_rows")
    out = tumbling_agg(df, keys, ts, size, [rows])
    return out.select(*keys, "window_start", "window_end", *[rule(F.col("_rows")).alias(name) for name, rule in rules.items()])
