"""Frequent phrases and how strongly their words belong together, by dynamic itemset counting.

Counting every phrase of up to five words would take far more room than the
corpus, so a longer phrase is counted only once its first and its last part, one
word shorter, have been seen often enough.  The corpus is dealt into shards that
are scanned in a circle.  After each shard, the phrases that reached the
threshold so far open the way to longer ones, which are counted from the next
shard on until they have met every shard once.  Phrases of all lengths are so
counted side by side, in far fewer passes than one for each length.

What is frequent so far travels to the tasks as a Bloom filter of a fixed size.
Bits are only ever added, so a phrase is due in a shard if the present filter has
all its parts and the one from a full circle ago did not: no list of pending
phrases is needed.  A false hit, or a clash of two phrases' hashes, only has a
phrase counted for nothing, as one last circle counts the frequent phrases by
their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.config import fresh_work_dir
from tidepool.llm.batches import text_slices
from tidepool.llm.components import stored
from tidepool.llm.word_hashes import SHINGLE_BASE, mix
from tidepool.sources.tables import read_table

LONGEST = 5
SHARDS = 2
FILTER_BITS = 1 << 27
HELD = 1 << 21
WORDS_AT_ONCE = 1 << 16
# Marks the end of a piece; no UTF-8 text has this byte.
BREAK = b"\xff"
PREPARE = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
LENGTH = np.uint64(7)


class WordHashes(dict):
    """A 64-bit hash of each word, 0 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = value = xxhash.xxh3_64_intdigest(word) | 1 if word != BREAK else 0
        return value


def prepared(texts: list[bytes]) -> bytes:
    """The texts in order, lower-cased and joined, with a ``BREAK`` as a word of its own between pieces."""
    return b" ".join(t + b"\n" for t in texts).translate(PREPARE).replace(BREAK, b" \xff ")


def words_and_breaks(texts: list[bytes]) -> list[bytes]:
    """The lower-cased words of the texts in order, with a ``BREAK`` between pieces."""
    return prepared(texts).split()


def word_starts(text: bytes) -> np.ndarray:
    """Where each word of a prepared text begins, and its end as the last: far smaller than a list of the words."""
    letters = np.frombuffer(text, np.uint8)
    blank = (letters == 32) | (letters == 9)
    return np.append(np.flatnonzero(~blank & np.append(True, blank[:-1])), len(text))


def first_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """The hash of each word as a phrase of one word, 0 for the end of a piece.  The lowest three bits of a phrase's hash hold its length."""
    return np.where(words != 0, mix(np.uint64(seed) + words) & ~LENGTH | np.uint64(1), np.uint64(0))


def longer_hashes(hashes: np.ndarray, following: np.ndarray, length: int) -> np.ndarray:
    """The hashes of phrases of ``length`` words from those of their first part and the word after it."""
    return mix(hashes * SHINGLE_BASE + following) & ~LENGTH | np.uint64(length)


class PhraseFilter:
    """The hashes of frequent phrases as bits, two for each; it holds all that it was given and rarely others."""

    def __init__(self, packed: bytes | None = None, size: int = FILTER_BITS):
        self.size = size
        self.words = np.frombuffer(zlib.decompress(packed), np.uint64) if packed else np.zeros(size // 64, np.uint64)

    def packed(self) -> bytes:
        return zlib.compress(self.words.tobytes(), 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = hashes != 0
        for shift in (3, 33):
            place = hashes[found] >> np.uint64(shift) & np.uint64(self.size - 1)
            found[found] = (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def add(self, frequent: DataFrame) -> bool:
        """Add the hashes in column ``hash``, gathered as one row for each 64 bits of the filter.

        Tells whether a bit is new that a phrase shorter than ``LONGEST`` has set.
        """
        places = F.explode(F.array(*[F.shiftrightunsigned("hash", s).bitwiseAND(F.lit(self.size - 1)) for s in (3, 33)]))
        bits = F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")
        rows = (frequent.select((F.col("hash").bitwiseAND(F.lit(7)) < LONGEST).alias("opens"), places.alias("place"))
                .groupBy("opens", F.shiftright("place", 6).alias("word")).agg(bits)).toArrow()
        opens, words = rows.column("opens").to_numpy(), rows.column("word").to_numpy()
        bits = rows.column("bits").to_numpy().view(np.uint64)
        grown = bool((bits[opens] & ~self.words[words[opens]]).any())
        np.bitwise_or.at(self.words, words, bits)
        return grown


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch, apart for each group."""
    groups = batch.column("group")
    for group in pc.unique(groups).to_pylist():
        yield group, batch.column("text").filter(pc.equal(groups, group)).cast(pa.binary()).to_pylist()


def _count_due(shard: DataFrame, first: bool, frequent: bytes, complete: bytes, size: int) -> DataFrame:
    """``hash`` and ``count`` of the phrases due in this shard, in parts that add up; single words only on the first circle."""
    schema = StructType([StructField("hash", LongType(), False), StructField("count", LongType(), False)])
    sent = shard.sparkSession.sparkContext.broadcast((frequent, complete))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = (PhraseFilter(packed, size) for packed in sent.value)
        hashes, held, n = WordHashes(), [], 0

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], names=schema.names)

        for batch in text_slices(batches):
            for group, texts in _by_group(batch):
                words = words_and_breaks(texts)
                values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                phrases = first_hashes(values, hashes[group.encode()])
                if first:
                    held.append(phrases[phrases != 0])
                    n += len(held[-1])
                # Where a frequent phrase begins, its hash, and whether it was frequent a full circle ago.
                at = np.flatnonzero(now.has(phrases))
                phrases = phrases[at]
                old = before.has(phrases)
                for length in range(2, LONGEST + 1):
                    both = np.flatnonzero(np.diff(at) == 1)
                    at, old = at[both], old[both] & old[both + 1]
                    phrases = longer_hashes(phrases[both], values[at + length - 1], length)
                    held.append(phrases[~old])
                    n += len(held[-1])
                    frequent = now.has(phrases)
                    at, phrases = at[frequent], phrases[frequent]
                    old = old[frequent] & before.has(phrases)
                if n > HELD:
                    yield flush()
                    held, n = [], 0
                if len(hashes) > HELD >> 3:
                    hashes.clear()
        yield flush()

    return shard.mapInArrow(count, schema)


def _count_named(texts: DataFrame, frequent: bytes, size: int) -> DataFrame:
    """``group``, ``phrase`` and exact ``count`` of every phrase in the filter, in parts that add up.

    A null phrase counts all words of its group.
    """
    schema = StructType([StructField("group", StringType()), StructField("phrase", StringType()), StructField("count", LongType(), False)])
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, hashes = PhraseFilter(sent.value, size), WordHashes()
        for batch in text_slices(batches, max_bytes=16 << 20):
            for group, own in _by_group(batch):
                text = prepared(own)
                starts = word_starts(text)
                # Only some of the words exist as objects at a time.
                cuts = [*starts[:-1:WORDS_AT_ONCE].tolist(), len(text)]
                values = np.concatenate([np.fromiter(map(hashes.__getitem__, text[a:b].split()), np.uint64) for a, b in pairwise(cuts)])
                names, counts = [None], [int(np.count_nonzero(values))]
                phrases = first_hashes(values, hashes[group.encode()])
                at = np.arange(len(phrases))
                for n in range(1, LONGEST + 1):
                    if n > 1:
                        both = np.flatnonzero(np.diff(at) == 1)
                        at = at[both]
                        phrases = longer_hashes(phrases[both], values[at + n - 1], n)
                    frequent = wanted.has(phrases)
                    at, phrases = at[frequent], phrases[frequent]
                    _, place, times = np.unique(phrases, return_index=True, return_counts=True)
                    at_text = at[place]
                    names += [b" ".join(text[a:b].split()).decode() for a, b in zip(starts[at_text].tolist(), starts[at_text + n].tolist())]
                    counts += times.tolist()
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(names), pa.string()), pa.array(names, pa.string()),
                                                  pa.array(counts, pa.int64())], names=schema.names)
                if len(hashes) > HELD >> 3:
                    hashes.clear()

    return texts.mapInArrow(count, schema)


def frequent_phrases(docs: DataFrame, group: Column, least: int = 100, text_col: str = "text", shards: int = SHARDS,
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """``group``, ``phrase`` (words joined by a space) and ``count`` of all phrases of one to five words found ``least`` times.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; a
    phrase is a run of words within a piece, and all its occurrences count.  A null ``phrase``
    has the number of all words.  Null and empty texts have none.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "phrases")
    texts = docs.select(group.cast("string").alias("group"), F.col(text_col).alias("text")).filter("text is not null and group is not null")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    texts.withColumn("shard", shard).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("group string, text string, shard int").parquet(f"{folder}/texts")

    frequent, grown, step = PhraseFilter(size=filter_bits), 0, 0
    sent = [frequent.packed()]
    due: DataFrame | None = None
    while step < grown + shards:
        before = sent[max(0, step - shards)]
        counted = _count_due(texts.filter(F.col("shard") == step % shards), step < shards, sent[-1], before, filter_bits)
        counted = counted.withColumn("since", F.lit(step))
        counted = (counted if due is None else counted.unionByName(due)).groupBy("hash").agg(F.sum("count").alias("count"), F.min("since").alias("since"))
        totals = stored(counted, folder, f"counts-{step}")
        # A phrase is kept until it is frequent or has met every shard.
        due = totals.filter((F.col("count") < least) & (F.col("since") > step + 1 - shards))
        step += 1
        if frequent.add(totals.filter(F.col("count") >= least)):
            grown = step
        sent.append(frequent.packed())
    named = _count_named(texts.drop("shard"), sent[-1], filter_bits)
    return named.groupBy("group", "phrase").agg(F.sum("count").alias("count")).filter(F.col("phrase").isNull() | (F.col("count") >= least))


def scored_phrases(counts: DataFrame, most: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``most`` highest-scoring phrases of each group, from the table of ``frequent_phrases``.

    A phrase found ``a`` times is cut after each of its words; a cut whose parts are
    found ``l`` and ``r`` times among the group's ``n`` words scores floor(1000 a n / (l r)).
    The least cut counts, ties to the earliest.  A phrase goes if a longer one around it is
    found at least ``covered_percent`` / 100 times as often.  Ranks order by score and ``a``,
    both descending, then by the phrase's bytes.
    """
    phrases = counts.filter("phrase is not null").withColumnRenamed("count", "a")
    sizes = counts.filter("phrase is null").select("group", F.col("count").alias("n"))
    candidates = phrases.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)
    part = phrases.select("group", F.col("phrase").alias("part"), F.col("a").alias("times"))

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("group", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("group", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = (cuts.join(part.toDF("group", "left", "l"), ["group", "left"]).join(part.toDF("group", "right", "r"), ["group", "right"])
            .join(sizes, "group"))
    big = {c: f"cast({c} as decimal(20, 0))" for c in "anlr"}
    score = F.expr(f"(1000 * {big['a']} * {big['n']}) div ({big['l']} * {big['r']})")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("group", "phrase", "a", "n").agg(least)

    inner = candidates.filter(F.size("words") > 2).select("group", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inner = inner.select("group", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("group", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    covered = F.coalesce(100 * F.col("around") >= covered_percent * F.col("a"), F.lit(False))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(around, ["group", "phrase"], "left").filter(~covered)
            .select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most, among those found 100 times."""
    docs = read_table(spark, data_dir, "documents")
    counts = stored(frequent_phrases(docs, F.coalesce("lang", F.lit("und"))), fresh_work_dir(spark, "phrases"), "frequent")
    return scored_phrases(counts).select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
