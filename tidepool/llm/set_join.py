"""Groups of documents joined by the exact similarity of their word-shingle sets, with PartEnum signatures.

Sets of at most ``r`` shingles with a similarity of ``g`` differ in at most
2 r (1 - g) / (1 + g) = k shingles.  If the space of all shingles is cut into more than
``k`` parts, two such sets therefore agree on one part at least, and the shingles of a
part are a signature.  For small sets, whose parts would hold too little, the parts are
fewer and larger, and every subset of them that could be free of differences makes a
signature.  Sets are banded by size so that similar ones lie in one band or in two
neighbouring ones: a set has signatures for its own band and for the next, and no
pair is ever missed.

Documents with one signature in common are candidates.  Each is compared with one
representative of the signature, so a group of copies gives as many pairs as it has
members; tasks first do so among their own documents, so that a signature that very
many share is a few rows when it is shuffled.  Only where a representative turns out to
be unlike a member and nothing else connects them, all members of the signature are
compared, in blocks: first by one byte for each part, then, for the few that agree on
enough parts, by their whole sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidepool.config import fresh_work_dir
from tidepool.llm.batches import text_slices
from tidepool.llm.components import connected_components, stored
from tidepool.llm.near_duplicates import (SHINGLE_WORDS, TEXT_BLOCK, bucket_sizes, bytes_of, confirmed_links, joining_links, member_blocks,
                                          set_fingerprint, texts_of_classes, with_roots)
from tidepool.llm.word_hashes import mix, shingle_sets
from tidepool.sources.tables import read_table

# Below so many possible differences, signatures are subsets of parts.
SUBSETS_BELOW = 12
HELD = 1 << 21
# Signatures in one cell of the signature space, which one task holds; a signature takes so many bytes there, a set's key as well.
CELL = 1 << 21
KEY_BYTES = 5
MARK_BLOCK = 1024


class Band:
    """The signatures that sets of up to ``largest`` shingles have in one size band."""

    def __init__(self, number: int, largest: int, percent: int):
        self.differences = 2 * largest * (100 - percent) // (100 + percent)
        k = self.differences
        if k < SUBSETS_BELOW:
            spoiled = min(k, 2)
            self.groups, parts = k // (spoiled + 1) + 1, spoiled + 2 if spoiled else 1
            self.subsets = np.array(list(combinations(range(parts), parts - spoiled)))
            self.spare = 0
        else:
            # More parts than needed, so that sets never have to agree on empty parts alone.
            self.spare = 7 + k // 16
            self.groups, parts, self.subsets = k + self.spare, 1, np.array([[0]])
        self.parts = parts
        total = self.groups * parts
        self.edges = np.array([(j << 64) // total for j in range(1, total)], dtype=np.uint64)
        names = np.arange(self.groups * len(self.subsets), dtype=np.uint64) | np.uint64(number << 40)
        self.salts = mix(names * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))

    def split(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part a sum over its shingles, and their number."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        ends = np.concatenate([[0], np.searchsorted(shingles, self.edges), [len(shingles)]])
        return np.diff(sums[ends]), np.diff(ends)

    def marks(self, shingles: np.ndarray) -> np.ndarray:
        """A byte for each part, equal for equal parts."""
        return mix(self.split(shingles)[0]).astype(np.uint8)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """One hash for each subset of parts."""
        parts, sizes = self.split(shingles)
        if self.parts > 1:
            parts = parts.reshape(self.groups, self.parts)[:, self.subsets].sum(axis=2, dtype=np.uint64).ravel()
        found = mix(parts + self.salts)
        if self.spare:
            empty = sizes == 0
            # Two similar sets share ``spare`` parts or more; all can be empty only if each set has so many empty ones.
            if np.count_nonzero(empty) < self.spare:
                return found[~empty]
        return found


@cache
def band_starts(percent: int, largest: int) -> list[int]:
    """The least set size of each band; a band ends where a set can no longer be similar to one of that size."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@cache
def size_band(number: int, percent: int) -> Band:
    start = 1
    for _ in range(number):
        start = start * 100 // percent + 1
    return Band(number, start * 100 // percent, percent)


def band_number(size: int, percent: int) -> int:
    return bisect_right(band_starts(percent, 1 << size.bit_length()), size) - 1


def set_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of a non-empty sorted set; similar sets share at least one."""
    number = band_number(len(shingles), percent)
    return np.concatenate([size_band(n, percent).signatures(shingles) for n in (number, number + 1)])


def set_key(fingerprint: bytes) -> int:
    """A short name of a set for the many signatures; should two sets share one, both are compared."""
    return int.from_bytes(fingerprint[:KEY_BYTES], "little")


def _described(rows: DataFrame) -> DataFrame:
    """Set size and class of each document; documents with equal sets are of one class."""
    schema = StructType([rows.schema["id"], rows.schema["text_key"], StructField("n_shingles", LongType(), False), StructField("class", BinaryType()),
                         StructField("key", LongType())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(bytes_of(batch, "text"), SHINGLE_WORDS)
            classes = [set_fingerprint(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(classes, pa.binary()), pa.array([c and set_key(c) for c in classes], pa.int64())], names=schema.names)

    return rows.mapInArrow(describe, schema)


_STAR = StructType([StructField("signature", LongType(), False), StructField("a", LongType(), False), StructField("b", LongType(), False)])
_CELLS = StructType([StructField("cell", LongType(), False), StructField("signatures", BinaryType(), False), StructField("a", BinaryType(), False),
                     StructField("b", BinaryType())])


def _packed(values: np.ndarray) -> bytes:
    """The lowest ``KEY_BYTES`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // KEY_BYTES, 8), dtype=np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BYTES)
    return out.view("<u8").ravel()


def _star(signatures: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each signature once and its least key; then each other key with its signature and that least key."""
    order = np.argsort(signatures, kind="stable")
    signatures, keys = signatures[order], keys[order]
    starts = np.flatnonzero(np.diff(signatures, prepend=~signatures[:1]))
    least = np.minimum.reduceat(keys, starts) if len(starts) else keys
    beside = np.repeat(least, np.diff(np.append(starts, len(keys))))
    others = np.flatnonzero(keys != beside)
    return signatures[starts], least, signatures[others], beside[others], keys[others]


def _stars(rows: DataFrame, percent: int, cell_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of set keys with a ``signature`` in common, which connect all sets that have it.

    Signatures travel packed, one row for each cell of their space; a cell is named by
    the first ``cell_bits`` bits and holds the bits after these.
    """
    kept = np.uint64(8 * KEY_BYTES)

    def within_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, seen, n = [], [], set(), 0

        def flush() -> pa.RecordBatch:
            found, least, shared, centre, other = _star(np.concatenate(held) >> np.uint64(64 - cell_bits) - kept, np.concatenate(keys))
            cells = found >> kept
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            out = [(int(cells[i]), _packed(found[i:j]), _packed(least[i:j]), None) for i, j in zip(cuts, cuts[1:], strict=False)]
            # Pairs found here need no cell, so that a signature of very many documents burdens no task.
            out += [(-1 - int(other[i]), shared[i:i + 4096].tobytes(), centre[i:i + 4096].tobytes(), other[i:i + 4096].tobytes())
                    for i in range(0, len(other), 4096)]
            columns = zip(*out, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(columns)], names=_CELLS.names)

        for batch in text_slices(batches, max_bytes=1 << 20):
            for shingles in shingle_sets(bytes_of(batch, "text"), SHINGLE_WORDS):
                if not len(shingles):
                    continue
                key = set_key(set_fingerprint(shingles))
                if key in seen:
                    continue
                seen.add(key)
                held.append(set_signatures(shingles, percent))
                keys.append(np.full(len(held[-1]), key, dtype=np.uint64))
                n += len(held[-1])
                if n > HELD:
                    yield flush()
                    held, keys, seen, n = [], [], set(), 0
        if n:
            yield flush()

    def between_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def pairs(signatures: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (signatures, a, b)], names=_STAR.names)

        def flush() -> pa.RecordBatch:
            found = _star(np.concatenate([_unpacked(s) for s, _ in held]), np.concatenate([_unpacked(a) for _, a in held]))
            return pairs(found[2] | np.uint64(cell) << kept, *found[3:])

        for batch in batches:
            for row in batch.to_pylist():
                if row["b"] is not None:
                    yield pairs(*(np.frombuffer(row[c], np.uint64) for c in ("signatures", "a", "b")))
                    continue
                if row["cell"] != cell and held:
                    yield flush()
                    held = []
                cell = row["cell"]
                held.append((row["signatures"], row["a"]))
        if held:
            yield flush()

    dealt = rows.select("text").mapInArrow(within_tasks, _CELLS).repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(between_tasks, _STAR)


def _marks(texts: DataFrame, percent: int) -> DataFrame:
    """``band`` of each class and the ``marks`` of its parts, in its own band and in the next."""
    schema = StructType([StructField("class", BinaryType()), StructField("band", LongType(), False), StructField("own", BinaryType(), False),
                         StructField("next", BinaryType(), False)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(bytes_of(batch, "text"), SHINGLE_WORDS)
            bands = [band_number(len(s), percent) for s in sets]
            marks = [pa.array([size_band(n + more, percent).marks(s).tobytes() for s, n in zip(sets, bands, strict=True)], pa.binary()) for more in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(bands, pa.int64()), *marks], names=schema.names)

    return texts.mapInArrow(describe, schema)


def _maybe_linked(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that agree on as many parts as similar sets of their sizes must."""
    sides = [marks.select(F.col("class").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("band", "own", "next")]) for x in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").filter("abs(band_a - band_b) <= 1")
    rows = joined.select("a", "b", "size_a", "size_b", F.expr("if(band_a < band_b, next_a, own_a)").alias("marks_a"),
                         F.expr("if(band_b < band_a, next_b, own_b)").alias("marks_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, size_a, size_b = (batch.column(c).to_pylist() for c in ("marks_a", "marks_b", "size_a", "size_b"))
            differ = [np.count_nonzero(np.frombuffer(p, np.uint8) != np.frombuffer(q, np.uint8)) for p, q in zip(x, y, strict=True)]
            near = [d * (100 + percent) <= (m + n) * (100 - percent) for d, m, n in zip(differ, size_a, size_b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return rows.mapInArrow(compare, "a binary, b binary")


def _near_pairs(members: GroupedData, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all members that may be linked to one with another root, by their marks."""
    def search(table: pa.Table) -> pa.Table:
        first = table.column("first").to_numpy()
        roots = table.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
        bands, sizes = table.column("band").to_numpy(), table.column("n_shingles").to_numpy()
        own, following = table.column("own").to_pylist(), table.column("next").to_pylist()
        names, pairs, tied = table.column("class").to_pylist(), [], np.arange(len(own))
        for band in np.unique(bands):  # nearly always one, or this and the one before
            there = (bands == band) | (bands == band - 1)
            rows = np.flatnonzero(there)
            marks = np.frombuffer(b"".join(own[i] if bands[i] == band else following[i] for i in rows.tolist()), np.uint8).reshape(len(rows), -1)
            second, against = rows[~first[rows]], marks[~first[rows]]
            for row, mark in zip(rows[first[rows]].tolist(), marks[first[rows]], strict=True):
                differ = np.count_nonzero(against != mark, axis=1)
                found = second[(differ * (100 + percent) <= (sizes[second] + sizes[row]) * (100 - percent)) & (roots[second] != roots[row])]
                for other in found[tied[found] != tied[row]].tolist():
                    if tied[other] != tied[row]:
                        pairs.append(sorted((names[row], names[other])))
                        tied = np.where(tied == tied[other], tied[row], tied)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    return members.applyInArrow(search, "a binary, b binary").distinct()


def _distinct_buckets(members: DataFrame, name: str) -> DataFrame:
    """One ``bucket`` of all that have the same members, as these need to be compared once."""
    content = F.sum(F.xxhash64(name).cast("decimal(38, 0)")).alias("content")
    return members.groupBy("bucket").agg(F.count("*").alias("n"), content).groupBy("n", "content").agg(F.min("bucket").alias("bucket")).select("bucket")


def _links_in_open_signatures(stars: DataFrame, unlike: DataFrame, classes: DataFrame, texts: DataFrame, marks: DataFrame,
                              roots: DataFrame | None, percent: int, folder: str) -> DataFrame | None:
    """Links between sets that share a signature of an ``unlike`` pair, enough to join all that have one."""
    opened = stars.join(unlike, ["a", "b"]).select("signature").distinct()
    members = stars.join(opened, "signature").select("signature", F.explode(F.array("a", "b")).alias("key")).distinct()
    members = stored(members, folder, "open-members")
    once = _distinct_buckets(members.select(F.col("signature").alias("bucket"), "key"), "key").withColumnRenamed("bucket", "signature")
    known = members.join(once, "signature").join(classes.select("key", "class", "n_shingles"), "key")
    known = stored(with_roots(known.select(F.col("signature").alias("bucket"), "class", "n_shingles"), roots), folder, "open-classes")
    sizes = stored(bucket_sizes(known), folder, "open-sizes")
    if sizes.isEmpty():
        return None
    near = stored(_near_pairs(member_blocks(known.join(marks, "class"), sizes, MARK_BLOCK), percent), folder, "near-pairs")
    if near.isEmpty():
        return None
    # Each set is now in one cluster only, however many signatures it shares.
    clusters = connected_components(near).select(F.col("node").alias("class"), F.col("root").alias("bucket"))
    known = stored(with_roots(clusters.join(classes.select("class", "n_shingles"), "class"), roots), folder, "near-classes")
    return joining_links(member_blocks(known.join(texts, "class"), bucket_sizes(known), TEXT_BLOCK), percent)


def similar_set_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: its id, ``n_shingles`` and ``group_id``, the least id that it reaches over links.

    Documents are linked if their sets of five-word shingles (A-Z as a-z) have a Jaccard
    similarity of at least ``percent`` / 100; every link counts, none is estimated.  A text of
    fewer words is one shingle.  A null text or one without words has none and stays
    alone.  Null ids are left out of the minimum; repeated rows are linked like any
    copies.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "set-join")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    described = stored(_described(rows), folder, "documents")
    classes = stored(described.filter("class is not null").groupBy("class", "key")
                     .agg(F.min(F.struct("id", "text_key")).alias("member"), F.min("id").alias("least_id"),
                          F.first("n_shingles").alias("n_shingles")), folder, "classes")
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    stars = stored(_stars(rows, percent, max(4, (shingles // CELL).bit_length())), folder, "stars")

    named = classes.select("key", "class", "n_shingles")
    pairs = (stars.select(F.col("a").alias("key_a"), F.col("b").alias("key_b")).distinct()
             .join(named.toDF("key_a", "a", "size_a"), "key_a").join(named.toDF("key_b", "b", "size_b"), "key_b"))
    pairs = stored(pairs, folder, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
    texts = stored(texts_of_classes(rows, wanted), folder, "texts")
    marks = stored(_marks(texts, percent), folder, "marks")
    links = stored(confirmed_links(_maybe_linked(pairs, marks, percent), texts, percent), folder, "links")
    roots = None if links.isEmpty() else connected_components(links)

    root_a = with_roots(pairs.select("key_a", "key_b", "b", F.col("a").alias("class")), roots).select("key_a", "key_b", F.col("b").alias("class"), F.col("root").alias("root_a"))
    unlike = with_roots(root_a, roots).filter("root != root_a").select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    unlike = stored(unlike, folder, "unlike")
    if not unlike.isEmpty():
        more = _links_in_open_signatures(stars, unlike, classes, texts, marks, roots, percent, folder)
        if more is not None:
            roots = connected_components(stored(links.union(more), folder, "links-all"))

    rooted = with_roots(classes.select("class", "least_id"), roots)
    least = rooted.groupBy("root").agg(F.min("least_id").alias("group_id"))
    groups = rooted.join(least, "root").select("class", "group_id")
    return (described.join(groups, "class", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("group_id")).alias("group_id")))


def document_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least document that each document reaches over similar shingle sets."""
    return similar_set_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("group_id", "component_id")
