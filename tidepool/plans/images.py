"""Bulk image jobs over a table of raw image files (one unsplit file per row).

File names, formats and all grouping are JVM expressions; decoding,
conversion and keypoint detection run per Arrow batch in the executors
(``mapInPandas``), one row per image, so work spreads over the files with no
shuffle and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions import pixels
from tidepool.sources.images import read_image_files, read_written_files, write_files
from tidepool.sources.tables import read_table

DECODED = "path string, decodable boolean, width int, height int, channels int, mode int, data binary"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def name_and_format(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``name`` and ``format``: the file name split at its last dot (no dot: no format)."""
    fname = file_name(F.col(path))
    has_dot = F.instr(fname, ".") > 0
    fmt = F.when(has_dot, F.substring_index(fname, ".", -1))
    name = F.when(has_dot, F.expr("substring(_fname, 1, length(_fname) - length(substring_index(_fname, '.', -1)) - 1)")) \
        .otherwise(fname)
    return df.withColumn("_fname", fname).withColumn("name", name).withColumn("format", fmt).drop("_fname")


def _decode_batches(with_pixels: bool, convert: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                img = pixels.decode(content)
                if img is None:
                    out.append((path, False, None, None, None, None, None))
                    continue
                w, h, ch, data = img
                if convert == "gray":
                    data, ch = pixels.gray(w, h, ch, data), 1
                elif convert == "gray3" and ch == 3:
                    data, ch = pixels.gray(w, h, ch, data, swap_rb=True), 1
                out.append((path, True, w, h, ch, pixels.MODE_BY_CHANNELS[ch], data if with_pixels else None))
            yield pd.DataFrame(out, columns=["path", "decodable", "width", "height", "channels", "mode", "data"])

    return run


def decode_images(files: DataFrame, with_pixels: bool = True, convert: str | None = None) -> DataFrame:
    """Decode every file row; ``convert`` is None, ``"gray"`` or ``"gray3"``."""
    return files.select("path", "content").mapInPandas(_decode_batches(with_pixels, convert), DECODED)


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, format, decodability, size and pixel type of every file."""
    decoded = decode_images(read_image_files(read_table(spark, data_dir, "image_files")), with_pixels=False)
    return name_and_format(decoded).select("path", "name", "format", "decodable", "width", "height",
                                           "channels", "mode")


def gray_images(files: DataFrame) -> DataFrame:
    decoded = decode_images(files, convert="gray").where("decodable")
    return name_and_format(decoded).select("path", "name", "format", "width", "height", "data")


def image_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image as 8-bit gray of the same size; undecodable files skipped."""
    return gray_images(read_image_files(read_table(spark, data_dir, "image_files")))


def image_grayscale_3ch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-channel images to gray with red and blue weights swapped; others unchanged."""
    decoded = decode_images(read_image_files(read_table(spark, data_dir, "image_files")), convert="gray3")
    return decoded.where("decodable").select("path", "width", "height", "channels", "mode", "data")


KEYPOINTS = "path string, x double, y double, size double, response double, octave int, layer int"


def _keypoint_batches(threshold: float, octaves: int, layers: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, w, h, data in zip(pdf["path"], pdf["width"], pdf["height"], pdf["data"]):
                for kp in pixels.fast_hessian(int(w), int(h), data, threshold, octaves, layers):
                    out.append((path, *kp))
            yield pd.DataFrame(out, columns=["path", "x", "y", "size", "response", "octave", "layer"])

    return run


def image_keypoints(spark: SparkSession, data_dir: str, threshold: float = 400.0, octaves: int = 4,
                    layers: int = 3) -> DataFrame:
    """Fast-Hessian blob keypoints of every decodable image: position, size, response."""
    gray = gray_images(read_image_files(read_table(spark, data_dir, "image_files")))
    return gray.select("path", "width", "height", "data").mapInPandas(
        _keypoint_batches(threshold, octaves, layers), KEYPOINTS)


def clashing_names(files: DataFrame) -> DataFrame:
    """File names that more than one decodable image has.  Only files that share a name are decoded."""
    named = files.withColumn("file_name", F.substring_index("path", "/", -1))
    shared = named.groupBy("file_name").agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    suspects = named.join(shared, "file_name", "left_semi").select("path", "content")
    decodable = decode_images(suspects, with_pixels=False).where("decodable")
    return (decodable.groupBy(F.substring_index("path", "/", -1).alias("file_name")).agg(F.count(F.lit(1)).alias("files"))
            .where("files > 1"))


def image_export(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write each gray image to its own lossless PNG file named ``name.format`` and read them back.

    Two images with one file name fail the job before anything is written.
    """
    work_dir = fresh_work_dir(spark, "image_export")
    target_dir = target_dir or f"{work_dir}/files"
    files = read_image_files(read_table(spark, data_dir, "image_files"))
    clashes = clashing_names(files).limit(5).collect()
    if clashes:
        raise ValueError(f"file name clash: {[r.file_name for r in clashes]}")
    named = gray_images(files).withColumn("file_name", F.substring_index("path", "/", -1))
    write_files(named.select("file_name", "width", "height", "data"), target_dir).write.parquet(f"{work_dir}/written")
    return read_written_files(spark.read.parquet(f"{work_dir}/written"), target_dir)
