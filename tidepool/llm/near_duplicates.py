"""Near-duplicate documents by MinHash, with odd sketches to check candidates.

1. Every text becomes its set of distinct word shingles; texts with equal sets
   form one class and go on as one.
2. MinHash bands give each class a few sort keys: a band's signature, then the
   next MinHash value.  Neighbours in that order with the same signature are
   candidates, all pairs in a small bucket and a chain through a large one, so
   their number grows with the documents and not with the square of a group.
3. An odd sketch holds, in each bit, the parity of the MinHash samples that fall
   on it.  The bits in which two sketches differ estimate high similarities
   closely, and pairs well below the threshold are dropped.
4. The rest is confirmed on the full shingle sets.  First each class checks one
   candidate, then more; pairs that confirmed links join already need no check.
5. Large buckets that still hold several groups are searched whole, in blocks that
   tasks compare two at a time: by sketches for the classes that may have a link
   to another group, then by the full shingle sets of these.  Tasks return only
   links that join groups.

There are as many bands as miss a pair at the threshold with a chance under 1 in
100,000; below a threshold of 0.73 the samples do not suffice for that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from tidepool.config import fresh_work_dir
from tidepool.llm.batches import text_slices
from tidepool.llm.components import connected_components, stored
from tidepool.llm.word_hashes import mix, shingle_sets
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 5
SAMPLES = 256
ROWS = 5
SKETCH_BITS = 512
# Estimates stray by about 0.028 at a similarity of 0.8, less above; five times that keep what may be a link.
MARGIN = 0.14
SMALL_BUCKET = 4
# Classes, and shingles, in a block of a large bucket.
SKETCH_BLOCK, TEXT_BLOCK, BLOCK_SHINGLES = 2048, 256, 1 << 20

_RANDOM = np.random.default_rng(20)
MULTIPLIERS = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
SAMPLE_NO = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set of shingle hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 512):
        block = low[None, at:at + 512] * MULTIPLIERS[:, None] + SHIFTS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def odd_sketch(least: np.ndarray) -> bytes:
    """Parities of the samples that fall on each bit."""
    bits = mix(SAMPLE_NO | least) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def band_count(percent: int) -> int:
    """Number of bands for a threshold of ``percent`` / 100."""
    missed_by_one = 1 - (min(percent, 99) / 100) ** ROWS
    return min(math.ceil(math.log(1e-5) / math.log(missed_by_one)), (SAMPLES - 1) // ROWS)


def band_keys(least: np.ndarray, bands: int) -> np.ndarray:
    """For each band 44 bits of its signature, then 20 bits of the MinHash value that follows the band."""
    rows = least[:bands * ROWS].reshape(bands, ROWS).astype(np.uint64)
    signature = np.arange(1, bands + 1, dtype=np.uint64)
    for j in range(ROWS):
        signature = mix(signature * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
    following = least[ROWS:bands * ROWS + 1:ROWS].astype(np.uint64)
    return ((signature >> np.uint64(20) << np.uint64(20)) | (following >> np.uint64(12))).view(np.int64)


def similarity(differing_bits: Column) -> Column:
    """Estimated Jaccard similarity from the number of differing sketch bits (a column)."""
    share = F.least(F.lit(0.499), differing_bits / SKETCH_BITS)
    return 1 + SKETCH_BITS / 2 * F.log(1 - 2 * share) / (2 * SAMPLES)


def set_fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], dtype="<u8").tobytes()


def shingle_classes(docs: DataFrame, bands: int) -> DataFrame:
    """Set size, class, sketch and band keys of each document (columns ``id``, ``text_key``, ``text``)."""
    schema = StructType([docs.schema["id"], docs.schema["text_key"], StructField("n_shingles", LongType(), False),
                         StructField("class", BinaryType()), StructField("sketch", BinaryType()),
                         StructField("keys", ArrayType(LongType(), False))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(bytes_of(batch, "text"), SHINGLE_WORDS)
            least = [min_hashes(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([None if m is None else odd_sketch(m) for m in least], pa.binary()),
                pa.array([None if m is None else band_keys(m, bands) for m in least], pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(describe, schema)


def bytes_of(batch: pa.RecordBatch | pa.Table, column: str) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def _neighbours(keys: DataFrame, folder: str) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of classes from (``key``, ``class``) rows, and the ``bucket`` of each large bucket.

    A bucket can lie across the border of two partitions, so the first and last
    rows of all partitions, which come as ``bucket`` and ``a``, are paired once more.
    """
    schema = StructType([StructField("a", BinaryType()), StructField("b", BinaryType()), StructField("bucket", LongType())])

    def rows(pairs: list[tuple[bytes | None, bytes | None]], buckets: list[int | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.binary()), pa.array([b for _, b in pairs], pa.binary()),
                                           pa.array(buckets, pa.int64())], names=schema.names)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_bucket, held_class, edge = np.zeros(0, np.int64), [], []
        for batch in batches:
            bucket = np.concatenate([held_bucket, batch.column("key").to_numpy() >> 20])
            classes = held_class + batch.column("class").to_pylist()
            new, found = len(held_class), []
            edge += list(zip(classes[new:], bucket[new:].tolist(), strict=True))[:SMALL_BUCKET - len(edge)]
            run_start = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
            place = np.arange(len(bucket)) - np.repeat(run_start, np.diff(np.append(run_start, len(bucket))))
            for lag in range(1, SMALL_BUCKET):
                # Beyond the direct neighbour only near the start of a bucket, which covers a small one whole.
                later = np.flatnonzero((bucket[lag:] == bucket[:-lag]) & ((place[lag:] < SMALL_BUCKET) | (lag == 1))) + lag
                found += [(classes[i - lag], classes[i]) for i in later.tolist() if i >= new]
            large = bucket[new:][place[new:] == SMALL_BUCKET].tolist()
            yield rows([(min(p), max(p)) for p in found] + [(None, None)] * len(large), [None] * len(found) + large)
            held_bucket, held_class = bucket[-SMALL_BUCKET:], classes[-SMALL_BUCKET:]
        edge += zip(held_class, held_bucket.tolist(), strict=True)
        yield rows([(c, None) for c, _ in edge], [b for _, b in edge])

    ordered = keys.repartitionByRange("key", "class").sortWithinPartitions("key", "class")
    found = stored(ordered.mapInArrow(link, schema).distinct(), folder, "neighbours")
    edges = found.filter("a is not null and b is null").select(F.shiftleft("bucket", 20).alias("key"), F.col("a").alias("class"))
    across = edges.repartition("key").sortWithinPartitions("key", "class").mapInArrow(link, schema)
    return found.union(across).filter("(a is null) = (b is null)").distinct()


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""
    first = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    schema = StructType([*pairs.select("a", "b").schema, StructField("linked", BooleanType(), False)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", max_bytes=1 << 20):
            linked = []
            for x, y in zip(shingle_sets(bytes_of(batch, "text_a"), SHINGLE_WORDS),
                            shingle_sets(bytes_of(batch, "text_b"), SHINGLE_WORDS), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                             names=["a", "b", "linked"])

    return rows.mapInArrow(compare, schema).filter("linked").select("a", "b")


def with_roots(classes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``classes`` with the ``root`` of each class; one without links is its own."""
    if roots is None:
        return classes.withColumn("root", F.col("class"))
    named = roots.select(F.col("node").alias("class"), F.col("root").alias("linked_root"))
    return classes.join(named, "class", "left").withColumn("root", F.coalesce("linked_root", "class")).drop("linked_root")


def member_blocks(members: DataFrame, sizes: DataFrame, block: int) -> GroupedData:
    """The members of each bucket in groups of two blocks, so that each two members with different roots meet.

    Members outside the bucket's largest component (``first``) meet all members;
    those inside it need not meet each other.
    """
    def count(n: str, shingles: str) -> Column:
        return F.ceil(F.greatest(F.col(n) / block, F.col(shingles) / BLOCK_SHINGLES)).cast("long")

    rows = members.join(sizes.select("bucket", "main", count("n_other", "other_shingles").alias("high"),
                                     count("n", "shingles").alias("wide")), "bucket")
    salt = F.xxhash64("class", "bucket")
    first = (rows.filter("root != main").withColumn("first", F.lit(True)).withColumn("x", F.pmod(salt, "high"))
             .withColumn("y", F.explode(F.expr("sequence(0L, wide - 1)"))))
    second = (rows.withColumn("first", F.lit(False)).withColumn("x", F.explode(F.expr("sequence(0L, high - 1)")))
              .withColumn("y", F.pmod(salt, "wide")))
    return first.unionByName(second).drop("main", "high", "wide").groupBy("bucket", "x", "y")


def bucket_sizes(members: DataFrame) -> DataFrame:
    """Members and shingles of each bucket with several roots, in all and outside its largest component ``main``."""
    parts = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    return (parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("shingles").alias("shingles"),
                                        F.max(F.struct("n", "root", "shingles")).alias("most"))
            .filter("n > most.n").select("bucket", "n", "shingles", F.col("most.root").alias("main"),
                                         F.expr("n - most.n").alias("n_other"),
                                         F.expr("shingles - most.shingles").alias("other_shingles")))


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of the two blocks in a group, and a number for each row's root."""
    first = table.column("first").to_numpy()
    roots = table.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
    return np.flatnonzero(first), np.flatnonzero(~first), roots


def _maybe_linked(members: GroupedData, percent: int) -> DataFrame:
    """``bucket`` and ``class`` of the members whose sketch is near that of a member with another root."""
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES / SKETCH_BITS * (1 - percent / 100 + MARGIN)))

    def search(table: pa.Table) -> pa.Table:
        first, second, roots = _sides(table)
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(table.num_rows, -1)
        near = np.zeros(table.num_rows, dtype=bool)
        for row in first:
            bits = np.bitwise_count(sketches[second] ^ sketches[row]).sum(axis=1, dtype=np.int64)
            found = second[(bits <= most) & (roots[second] != roots[row])]
            near[found] = True
            near[row] = len(found) > 0
        return table.select(["bucket", "class"]).filter(pa.array(near))

    return members.applyInArrow(search, "bucket long, class binary").distinct()


def joining_links(members: GroupedData, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between members with different roots, by their full shingle sets; no more than join them."""
    def search(table: pa.Table) -> pa.Table:
        first, second, roots = _sides(table)
        names, links = table.column("class").to_pylist(), []
        sets = shingle_sets(bytes_of(table, "text"), SHINGLE_WORDS)
        sizes = np.array([len(s) for s in sets])
        values, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in second)]), return_inverse=True)
        starts = np.cumsum(sizes[second]) - sizes[second]
        for row in first if len(second) else []:
            at = np.minimum(np.searchsorted(values, sets[row]), len(values) - 1)
            shared = np.zeros(len(values), dtype=bool)
            shared[at[values[at] == sets[row]]] = True
            both = np.add.reduceat(shared[places], starts, dtype=np.int64)
            linked = 100 * both >= percent * (sizes[row] + sizes[second] - both)
            for other in second[linked & (roots[second] != roots[row])].tolist():
                if roots[other] != roots[row]:
                    links.append(sorted((names[row], names[other])))
                    roots = np.where(roots == roots[other], roots[row], roots)
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return members.applyInArrow(search, "a binary, b binary")


def texts_of_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``class`` and the text of its member."""
    wanted = classes.select("class", F.col("member.id").alias("id"), F.col("member.text_key").alias("text_key"))
    return (rows.alias("r").join(wanted.alias("w"), F.expr("r.text_key = w.text_key and r.id <=> w.id"))
            .groupBy("w.class", "w.id", "w.text_key").agg(F.first("r.text").alias("text")).select("class", "text"))


def _links_in_large_buckets(rows: DataFrame, classes: DataFrame, large: DataFrame, roots: DataFrame | None,
                            percent: int, folder: str) -> DataFrame | None:
    """Links between classes with different roots that share a large bucket, enough to join all that have one."""
    keys = classes.select("class", "n_shingles", F.explode("keys").alias("key"))
    members = keys.withColumn("bucket", F.shiftright("key", 20)).drop("key").join(large, "bucket")
    members = stored(with_roots(members, roots), folder, "large-members")
    sizes = stored(bucket_sizes(members), folder, "large-sizes")
    if sizes.isEmpty():
        return None
    sketched = members.join(classes.select("class", "sketch"), "class")
    near = stored(_maybe_linked(member_blocks(sketched, sizes, SKETCH_BLOCK), percent), folder, "near-members")
    if near.isEmpty():
        return None
    texts = stored(texts_of_classes(rows, classes.join(near.select("class").distinct(), "class")), folder, "near-texts")
    members = stored(members.join(near, ["bucket", "class"]), folder, "open-members")
    sizes = stored(bucket_sizes(members), folder, "open-sizes")
    return joining_links(member_blocks(members.join(texts, "class"), sizes, TEXT_BLOCK), percent)


def near_duplicate_groups(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: its id, ``text_key`` (a hash of the text), ``n_shingles``, ``group`` and ``group_id``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, and form a group with all they
    reach over links.  ``group_id`` is the least id in the group.  A null text or
    one without words has no shingle, a null ``group`` and its own id as
    ``group_id``.  Null ids are left out of the minimum; repeated rows are linked
    like any copies.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    described = stored(shingle_classes(rows, band_count(percent)), folder, "documents")
    classes = stored(described.filter("class is not null").groupBy("class")
                     .agg(F.min(F.struct("id", "text_key")).alias("member"), F.min("id").alias("least_id"),
                          F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
                          F.first("keys").alias("keys")), folder, "classes")

    near = stored(_neighbours(classes.select(F.explode("keys").alias("key"), "class"), folder), folder, "candidates")
    pairs, large = near.filter("a != b").select("a", "b"), near.filter("bucket is not null").select("bucket").distinct()
    sketch = classes.select("class", F.col("sketch"))
    pairs = (pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
             .withColumn("alike", similarity(_differing_bits("sketch_a", "sketch_b")))
             .filter(F.col("alike") >= percent / 100 - MARGIN).select("a", "b", "alike"))
    pairs = stored(pairs, folder, "pairs-0")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
    texts = stored(texts_of_classes(rows, wanted), folder, "texts")

    links, roots, checks, step = None, None, 1, 0
    while not pairs.isEmpty():
        step += 1
        # Prefer clearly similar pairs, then the least partner: the links then form shallow trees.
        order = Window.partitionBy("b").orderBy(F.col("alike") < percent / 100 + 0.03, "a")
        ranked = stored(pairs.withColumn("turn", F.row_number().over(order)), folder, f"ranked-{step}")
        found = confirmed_links(ranked.filter(F.col("turn") <= checks), texts, percent)
        found = stored(found if links is None else found.union(links), folder, f"links-{step}")
        links, roots = found, connected_components(found)
        root_a, root_b = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
        open_pairs = (ranked.filter(F.col("turn") > checks).join(root_a, "a", "left").join(root_b, "b", "left")
                      .filter("not coalesce(root_a, a) <=> coalesce(root_b, b)").select("a", "b", "alike"))
        pairs = stored(open_pairs, folder, f"pairs-{step}")
        checks *= 8

    if not large.isEmpty():
        found = _links_in_large_buckets(rows, classes, large, roots, percent, folder)
        if found is not None:
            found = stored(found if links is None else found.union(links), folder, "links-all")
            roots = connected_components(found)

    rooted = with_roots(classes.select("class", "least_id"), roots).withColumnRenamed("root", "group")
    least = rooted.groupBy("group").agg(F.min("least_id").alias("group_id"))
    groups = rooted.select("class", "group").join(least, "group").select("class", "group", "group_id")
    return (described.select("id", "text_key", "n_shingles", "class").join(groups, "class", "left")
            .select(F.col("id").alias(id_col), "text_key", "n_shingles", "group",
                    F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("group_id")).alias("group_id")))


def _differing_bits(a: str, b: str) -> Column:
    """Number of bits in which two binary columns of ``SKETCH_BITS`` bits differ."""
    words = [F.bit_count(F.conv(F.hex(F.substring(a, at, 8)), 16, -10).cast("long")
                         .bitwiseXOR(F.conv(F.hex(F.substring(b, at, 8)), 16, -10).cast("long")))
             for at in range(1, SKETCH_BITS // 8, 8)]
    return sum(words[1:], words[0])


def without_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group, that of the least id; texts without words all stay."""
    groups = near_duplicate_groups(docs, percent, id_col, text_col).withColumnRenamed(id_col, "id")
    least = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("least")
    stay = (groups.filter("group is not null").groupBy("group").agg(least)
            .select(F.col("least.id").alias("stay_id"), F.col("least.text_key").alias("stay_key")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    one = (rows.filter("worded").join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("text_key") == F.col("stay_key")))
           .dropDuplicates(["id", "text_key"]))
    return one.select("row.*").unionByName(rows.filter("not worded").select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one that stays."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("group_id").alias("component_id"),
                         F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
