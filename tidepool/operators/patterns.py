"""Event-sequence patterns on ordered per-key tables.

A contiguous two-step pattern ("A then B, adjacent, within a time bound")
is a predicate over each row and its immediate predecessor in the key's
order.  Built on ``operators.ordered`` so a hot key is matched in slices.
Matches overlap: three adjacent A events give two A-A matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidepool.operators.ordered import ordered_slices


def adjacent_pairs(df: DataFrame, key: str, ts: str, seq: str, carry: Sequence[str],
                   predicate: Column, prev: str = "_prev", dedupe: bool = False,
                   ticks: int = 1000) -> DataFrame:
    """Rows that, with their predecessor (struct ``prev`` of ``carry`` fields),
    satisfy ``predicate``.  Order within a key is (ts, seq),
    with ``ticks`` units of ``ts`` in a second.  ``dedupe`` drops
    exact copies sharing ``seq`` inside the slice partitioning."""
    o = ordered_slices(df, [key], [ts, seq], ts, dedupe, ticks).with_neighbours(list(carry), prev)
    return o.result().where(predicate)
