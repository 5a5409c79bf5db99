"""Per-group top-N.

``row_number`` over a per-group window followed by ``rank <= n`` is planned by
Spark as a ``WindowGroupLimit``: each task keeps only ``n`` rows per group
before the exchange and the final window, so a huge group never has to be
sorted whole.  Callers rank *aggregated* rows (counts per item), whose number
per group is bounded by the item vocabulary, not by the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str] | str, score: str, tie: str, n: int,
                    rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Rows ranked 1..n within each group by ``score`` (descending), ties by ``tie`` ascending.

    Never more than ``n`` rows per group; rank is an ``int`` starting at 1.
    """
    groups = [group] if isinstance(group, str) else list(group)
    order: Column = F.col(score).desc() if descending else F.col(score).asc()
    w = Window.partitionBy(*groups).orderBy(order, F.col(tie).asc())
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))
