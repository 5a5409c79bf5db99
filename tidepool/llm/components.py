"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back, which cuts their lineage for good."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``): the least node that it reaches.

    Each pass takes the least root among a node's neighbours and then that root's
    own root, so that distances at least halve; it ends when nothing changes.
    Nodes without links do not appear.
    """
    folder = fresh_work_dir(links.sparkSession, "components")
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), folder, "links")
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = stored(least.select("node", F.least("node", "near").alias("root")), folder, "roots-0")
    step = 0
    while True:
        step += 1
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        seen = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = seen.join(jump, "next").select("node", F.least("next", "beyond").alias("root"),
                                               (F.least("next", "beyond") != F.col("root")).alias("changed"))
        result = stored(moved, folder, f"roots-{step}")
        roots = result.select("node", "root")
        if result.filter("changed").isEmpty():
            return roots
