"""Token ids in bit-plane-shuffled, compressed chunks.

Each fixed-size chunk of ids is turned into planes, one for each bit of the ids,
and each plane is compressed with zstandard: the high bits of token ids vary
little and almost vanish.  Chunks lie in Parquet rows, which hold whole
documents, their lengths and an index of the chunks, so that Spark reads and
writes them on any store and a reader needs no other row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

from tidepool.config import fresh_work_dir
from tidepool.llm.batches import text_slices, texts_of
from tidepool.llm.tokens import id_encoder, tokenizer_path
from tidepool.sources.tables import read_table

CHUNK_IDS = 1 << 14
SEGMENT_IDS = 1 << 16
END_ID = 2


def shuffle_chunk(ids: np.ndarray) -> list[bytes]:
    """One compressed plane for each bit of the ids, lowest first, without the empty planes above the highest bit."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    used = int(ids.max(initial=0)).bit_length()
    return [compress(np.packbits((ids >> np.uint32(bit)).astype(np.uint8) & 1).tobytes()) for bit in range(used)]


def restore_chunk(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of a chunk from its planes."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(count, dtype="<u4")
    for bit, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(expand(plane), dtype=np.uint8), count=count).astype(np.uint32) << np.uint32(bit)
    return ids


def write_ids(docs: DataFrame, path: str, vocabulary: str = "word_bpe_49k.json", folder: str | None = None,
              end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all documents to ``path``, in ascending order of their id, each with ``end_id`` after it.

    A null or empty text has the end id alone; null ids come first, and documents
    with one id follow the order of a hash of their text.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    whole = LongType()
    schema = StructType([
        StructField("part", IntegerType(), False), StructField("first", whole, False),
        StructField("ids", ArrayType(rows.schema["id"].dataType), False), StructField("lengths", ArrayType(whole, False), False),
        StructField("chunk_ids", ArrayType(whole, False), False),  # the index: each chunk's ids and its planes' sizes
        StructField("plane_sizes", ArrayType(ArrayType(whole, False), False), False), StructField("planes", BinaryType(), False)])
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first, held, size = id_encoder(tokenizer_path(vocabulary, folder)), TaskContext.get().partitionId(), 0, [], 0
        kind = None

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), dtype="<u4")
            chunks = [ids[at:at + CHUNK_IDS] for at in range(0, len(ids), CHUNK_IDS)]
            planes = [shuffle_chunk(c) for c in chunks]
            values = [part, first, [d for d, _ in held], [len(i) // 4 for _, i in held], [len(c) for c in chunks],
                      [[len(p) for p in own] for own in planes], b"".join(p for own in planes for p in own)]
            longs = pa.list_(pa.int64())
            types = [pa.int32(), pa.int64(), pa.list_(kind), longs, longs, pa.list_(longs), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=schema.names)

        for batch in text_slices(batches):
            kind = batch.schema.field("id").type
            for doc, ids in zip(batch.column("id").to_pylist(), encoder.encode(texts_of(batch)), strict=True):
                held.append((doc, ids + end))
                size += len(ids) // 4 + 1
                if size >= SEGMENT_IDS:
                    yield segment()
                    first, held, size = first + size, [], 0
        if held:
            yield segment()

    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row a document from the files at ``path``: its id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row for each task that wrote.
    parts = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = segments.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    placed = placed.withColumn("first", F.col("first") + F.col("before")).drop("part", "before")
    schema = StructType([StructField("id", segments.schema["ids"].dataType.elementType), StructField("start", LongType(), False),
                         StructField("ids", BinaryType(), False)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "ids"}
                at, ids = 0, []
                for count, sizes in zip(row["chunk_ids"], row["plane_sizes"], strict=True):
                    ends = list(accumulate(sizes, initial=at))
                    ids.append(restore_chunk([row["planes"][a:b] for a, b in zip(ends, ends[1:], strict=False)], count))
                    at = ends[-1]
                raw, ends = np.concatenate(ids).tobytes(), list(accumulate(row["lengths"], initial=0))
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[i].values, pa.array([row["first"] + e for e in ends[:-1]], pa.int64()),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())], names=schema.names)

    return placed.mapInArrow(decode, schema).withColumnRenamed("id", id_col)


def stored_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back, and give each document's place, length and checksum."""
    path = fresh_work_dir(spark, "token-ids")
    write_ids(read_table(spark, data_dir, "documents"), path)
    return read_ids(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
