"""Restartable ingest: validate a raw stream into a clean table and a quarantine.

One streaming query reads the source once.  Redelivered copies are dropped by
their key whatever their age, so records may arrive in any order; the key state
lives in the checkpoint.  Each batch writes its valid, typed rows and its invalid
rows, with their raw values, to a folder of its own number in either output.  A
retried batch writes the same folders again, so a restart neither loses nor
repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.sources.tables import stream_table
from tidepool.streaming.runner import batch_folder_sink, drain


def ingest_with_quarantine(spark: SparkSession, data_dir: str, table: str, schema: StructType,
                           target_dir: str, valid: Column, typed: Callable[[DataFrame], DataFrame],
                           dedupe: Sequence[str], partition_by: Sequence[str] | None,
                           max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Run the ingest over the available input; return the (clean, quarantine) folders."""
    clean_dir, quarantine_dir = f"{target_dir}/clean", f"{target_dir}/quarantine"
    is_valid = F.coalesce(valid, F.lit(False))
    write_clean = batch_folder_sink(clean_dir, lambda b: typed(b.where(is_valid)), list(partition_by or []))
    write_rest = batch_folder_sink(quarantine_dir, lambda b: b.where(~is_valid))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_clean(batch, batch_id)
            write_rest(batch, batch_id)
        finally:
            batch.unpersist()

    source = stream_table(spark, data_dir, table, schema, max_files_per_trigger).dropDuplicates(list(dedupe))
    drain(source.writeStream.option("checkpointLocation", f"{target_dir}/_checkpoint").foreachBatch(write))
    return clean_dir, quarantine_dir
