"""Running restartable streaming queries to the end of the available input.

Every query here uses a checkpoint folder, so a stop (or a lost driver) and
a later run with the same folders continue exactly where the last committed
batch ended: file sinks commit each batch atomically through their metadata
log, and ``foreachBatch`` sinks write one folder per batch id, overwriting on
a retry.  ``availableNow`` processes everything present at start, possibly in
several batches, then stops - the graceful stop of a replayable source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait until it has
    processed all input available at start; raise if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def batch_folder_sink(target_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                      partition_by: list[str] | None = None):
    """An idempotent ``foreachBatch`` function: batch ``b`` is written to
    ``target_dir/batch_id=b``, overwriting whatever a failed attempt of the
    same batch left, so a replayed batch never doubles rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{target_dir}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read all batch folders written by ``batch_folder_sink`` (with ``batch_id``)."""
    return spark.read.option("basePath", target_dir).parquet(f"{target_dir}/batch_id=*")
