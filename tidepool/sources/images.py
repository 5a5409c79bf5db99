"""Image files in and out.

Input is one row per file (path, content), as Spark's ``binaryFile`` source
lists a folder; files are never split.  Output writes one file per image
from the executors through Arrow's filesystem layer (local, HDFS or object
stores), so image bytes never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tidepool.functions import pixels


def list_image_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """A folder of image files as (path, modification_time, length, content) rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def read_image_files(files: DataFrame) -> DataFrame:
    """The (path, content) columns of a file listing."""
    return files.select("path", "content")


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    if folder.startswith("file:"):
        local = folder[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if folder.startswith("s3a://"):
        folder = folder.replace("s3a", "s3", 1)
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


def _write_batches(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(folder)
        fs.create_dir(base, recursive=True)
        for pdf in batches:
            sizes = []
            for name, w, h, data in zip(pdf["file_name"], pdf["width"], pdf["height"], pdf["data"]):
                body = pixels.encode_png_gray(int(w), int(h), data)
                # A retried task rewrites the same bytes under the same name.
                with fs.open_output_stream(f"{base}/{name}") as out:
                    out.write(body)
                sizes.append(len(body))
            yield pd.DataFrame({"file_name": pdf["file_name"], "bytes": sizes})

    return run


def write_files(images: DataFrame, folder: str) -> DataFrame:
    """Write (file_name, width, height, data) gray images as lossless PNG files.

    Names must be distinct.  The result has ``file_name`` and ``bytes`` of each file
    and writes the files whenever it is computed; any write error fails its task and
    so the job.
    """
    return images.mapInPandas(_write_batches(folder), "file_name string, bytes long")


def _read_batches(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(folder)
        for pdf in batches:
            for name in pdf["file_name"]:
                with fs.open_input_stream(f"{base}/{name}") as stream:
                    image = pixels.decode(stream.read())
                if image is None:
                    raise ValueError(f"written image is not readable: {name}")
                width, height, _, data = image
                yield pd.DataFrame({"file_name": [name], "width": [width], "height": [height], "data": [data]})

    return run


def read_written_files(written: DataFrame, folder: str) -> DataFrame:
    """The images that ``written`` names, read by name: listing a folder would hide names that begin with ``_`` or ``.``."""
    return written.select("file_name").mapInPandas(_read_batches(folder), "file_name string, width int, height int, data binary")
