"""Harmonic packing of token ids into fixed-length sequences.

A piece of ``l`` tokens is of class ``k`` if ``capacity/(k+1) < l <= capacity/k``,
and a sequence of class ``k`` takes exactly ``k`` pieces.  Workers fill their own
sequences and need not know of each other.  Documents are cut first: into whole
sequences, then halves, quarters, eighths and sixteenths, whose classes waste
nothing, and one shorter rest.  What is left in a task's unfinished sequences is
packed together at its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidepool.llm.batches import text_slices, texts_of
from tidepool.llm.tokens import id_encoder, tokenizer_path
from tidepool.sources.tables import read_table

ROWS_PER_BATCH = 4096


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, binary fractions down to a sixteenth, and the rest."""
    cuts, part = [capacity] * (total // capacity), capacity // 2
    rest = total % capacity
    while part >= max(1, capacity // 16):
        if rest >= part:
            cuts.append(part)
            rest -= part
        part //= 2
    return cuts + [rest] if rest else cuts


class HarmonicPacker:
    """Places pieces of one task; gives (piece, sequence, offset) once a sequence is complete."""

    def __init__(self, capacity: int):
        self.capacity, self.sequence, self.open = capacity, 0, {}

    def _close(self, pieces: list[tuple[int, object]]) -> Iterator[tuple[object, int, int]]:
        offset = 0
        for length, piece in pieces:
            yield piece, self.sequence, offset
            offset += length
        self.sequence += 1

    def add(self, length: int, piece: object) -> Iterator[tuple[object, int, int]]:
        k = self.capacity // length
        held = self.open.setdefault(k, [])
        held.append((length, piece))
        if len(held) == k:
            yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple[object, int, int]]:
        """Pack the unfinished sequences' pieces together, longest first; they are fewer than the classes' sum."""
        bins: list[list] = []
        for length, piece in sorted((p for held in self.open.values() for p in held), key=lambda p: -p[0]):
            fits = next((b for b in bins if b[0] + length <= self.capacity), None)
            if fits is None:
                bins.append(fits := [0, []])
            fits[0] += length
            fits[1].append((length, piece))
        self.open = {}
        for _, pieces in bins:
            yield from self._close(pieces)


def pack_documents(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None, end_id: int = 0,
                   capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of all documents, cut into pieces and placed in sequences of at most ``capacity`` ids.

    One row a piece: the document's id, ``start`` (its ids before the piece),
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every document ends with
    ``end_id``, so a null or empty text has one piece of one id.  Repeated rows
    are packed as often as they occur; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["start", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([rows.schema["id"], *(StructField(n, BinaryType() if n == "ids" else LongType(), False)
                                              for n in names)])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = id_encoder(tokenizer_path(vocabulary, folder)), HarmonicPacker(capacity)
        first_sequence = TaskContext.get().partitionId() << 40
        kind = None
        placed: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*((*piece, first_sequence + sequence, offset) for piece, sequence, offset in rows),
                               strict=True))
            types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=["id", *names])

        for batch in text_slices(batches):
            kind = batch.schema.field("id").type
            for doc, ids in zip(batch.column("id").to_pylist(), encoder.encode(texts_of(batch)), strict=True):
                ids += end
                start, total = 0, len(ids) // 4
                for length in cut_lengths(total, capacity):
                    placed += packer.add(length, (doc, start, ids[4 * start:4 * (start + length)], total))
                    start += length
                while len(placed) >= ROWS_PER_BATCH:
                    yield batch_of(placed[:ROWS_PER_BATCH])
                    placed = placed[ROWS_PER_BATCH:]
        placed += packer.finish()
        if placed:
            yield batch_of(placed)

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
