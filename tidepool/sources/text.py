"""Plain text lines: one record per line, UTF-8.

Only ``\\n`` separates lines in both directions, so carriage returns, tabs and
spaces inside a value survive a round trip byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, out: str = "line") -> DataFrame:
    """A file or folder of text files as one row per line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", out)


def stream_lines(spark: SparkSession, path: str, out: str = "line") -> DataFrame:
    """New text files appearing in a folder, as a stream of lines."""
    return spark.readStream.option("lineSep", "\n").text(path).withColumnRenamed("value", out)


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the single string column of ``df`` as text lines, one file per partition."""
    df.write.mode(mode).option("lineSep", "\n").text(path)


def read_socket_lines(spark: SparkSession, host: str, port: int, out: str = "line") -> DataFrame:
    """Newline-delimited text from a TCP peer, as a stream (not replayable:
    use it for live demos; files or a broker for anything that must restart)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .withColumnRenamed("value", out))
