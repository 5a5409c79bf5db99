"""Parquet tables, as batch DataFrames or as replayable streams.

A data folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return read_table(spark, data_dir, name).schema


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows below ``path``; none if nothing was ever written there."""
    return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a table as a file stream with a fixed schema.

    The folder may hold other tables, so only files named ``<name>.parquet``
    (or parts under a ``<name>.parquet`` folder) are picked up.  The schema is
    fixed up front, as streaming file sources require.
    """
    schema = schema or table_schema(spark, data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
