"""How a set of filters interact: what each order of them removes, doubles or removes alone.

A filter chain removes a document at the first of its filters that the document
fails.  Which document fails which filters is a mask; where each order places a
filter is a row of positions.  The least position among a mask's filters, a
min-plus product of the two matrices, is the step at which that order removes
the mask's documents.  The corpus is therefore read once, reduced to the number
of documents of each mask in each part, and every order is worked out from these
few counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tidepool.llm.batches import text_slices
from tidepool.sources.tables import read_table

WEIGHTS = ["documents", "good", "toxic"]
TEXT_FILTERS = ["few words", "repeated words", "capitals", "symbols", "copy"]
COPY = 1 << 4
BLOCK = 1 << 20
WORD_SPACE = re.compile(rb"[\x20\x09-\x0D]")
CAPITALS = bytes(range(65, 91))
SYMBOLS = re.compile(rb"[#$%&*|]")


@cache
def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and for each mask and order the position of the filter that removes the mask.

    Bit ``f`` of a mask says that filter ``f`` fails.  A mask without failures
    has the position ``filters``: nothing removes it.
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    cost = np.where(fails == 1, 0, filters)
    return orders, np.minimum(filters, (cost[:, None, :] + positions[None]).min(axis=2))


def order_counts(counts: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """For one part, from the weights of each mask (one row for each of ``WEIGHTS``), an orders x steps table of each count."""
    orders, removed_at = removal_steps(filters)
    masks, steps = np.arange(1 << filters), np.arange(filters)
    removed = np.zeros((len(counts), len(orders), filters), dtype=np.int64)
    for step in steps:
        removed[:, :, step] = counts @ (removed_at == step)
    # The filter of a step also fails on what an earlier one removed.
    failing = np.stack([counts[0] @ (masks >> f & 1) for f in range(filters)])
    by_filter = np.zeros(filters, dtype=np.int64)
    np.add.at(by_filter, orders, removed[0])
    return {"kept": counts[0].sum() - removed[0].cumsum(axis=1), "removed": removed[0], "redundant": failing[orders] - removed[0],
            "unique_fails": counts[0][1 << orders], "good_lost": removed[1], "toxic_lost": removed[2], "shapley": by_filter[orders]}


def audit_orders(masks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every order of the filters over the documents counted in ``masks``, one row for each part, order and step.

    ``masks`` has columns ``part``, ``mask`` and one long for each of ``WEIGHTS``; rows of one
    part and mask add up.  ``names`` holds one letter for each filter, that of bit 0
    first.  Without rows there are no parts and the result is empty.  The orders grow
    with the factorial of the filters, so this is for about seven at most.
    """
    filters = len(names)
    summed = masks.groupBy("part", "mask").agg(*[F.sum(w).alias(w) for w in WEIGHTS])
    parts = summed.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("masks"))  # at most 2 ** filters entries
    fields = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = StructType([StructField("part", StringType()), StructField("filter_order", StringType(), False),
                         StructField("step", IntegerType(), False), *(StructField(f, LongType(), False) for f in fields)])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, _ = removal_steps(filters)
        labels = np.repeat(["".join(names[f] for f in order) for order in orders], filters)
        steps = np.tile(np.arange(1, filters + 1, dtype=np.int32), len(orders))
        for batch in batches:
            for part, rows in zip(batch.column("part").to_pylist(), batch.column("masks").to_pylist(), strict=True):
                counts = np.zeros((len(WEIGHTS), 1 << filters), dtype=np.int64)
                for row in rows:
                    counts[:, row["mask"]] = [row[w] for w in WEIGHTS]
                found = order_counts(counts, filters)
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(steps), pa.string()), pa.array(labels, pa.string()), pa.array(steps),
                                                  *(pa.array(found[f].ravel()) for f in fields)], names=schema.names)

    return parts.mapInArrow(audit, schema)


def _word_counts(text: bytes) -> tuple[int, int]:
    """Words and distinct words; a long text is split in blocks that end at white space."""
    if len(text) <= BLOCK:
        words = text.split()
        return len(words), len(set(words))
    total, seen, at = 0, set(), 0
    while at < len(text):
        space = WORD_SPACE.search(text, at + BLOCK)
        end = space.end() if space else len(text)
        words = text[at:end].split()
        total, at = total + len(words), end
        seen.update(words)
    return total, len(seen)


def text_mask(text: bytes, characters: int) -> int:
    """Which of the filters on a single text fail: under 200 words, under half of the words distinct,
    more than 2 % capitals A-Z, any of the characters ``#$%&*|``."""
    words, distinct = _word_counts(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((words < 200) | (100 * distinct < 50 * words) << 1 | (100 * capitals > 2 * characters) << 2
            | (SYMBOLS.search(text) is not None) << 3)


def text_filter_masks(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_col: str = "source") -> DataFrame:
    """The table that ``audit_orders`` takes, for the filters ``TEXT_FILTERS`` over whole texts.

    The last filter fails on every document whose text another with a smaller id
    has; of repeated rows, all but one count as copies.  A null text is the empty
    text and a null part the empty string.  ``labels`` gives ``quality`` and ``toxic``
    by the same id; documents without a label are neither good nor toxic.  Null ids
    count as the smallest.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], StructField("part", StringType()), StructField("text_key", BinaryType(), False),
                         StructField("mask", IntegerType(), False)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            raw = texts.cast(pa.binary()).to_pylist()
            keys = [hashlib.blake2b(t, digest_size=16).digest() for t in raw]
            masks = [text_mask(t, n) for t, n in zip(raw, pc.utf8_length(texts).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(keys, pa.binary()),
                                              pa.array(masks, pa.int32())], names=schema.names)

    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = rows.mapInArrow(describe, schema).join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # One row for each text, part and label, so that a text with very many copies is a few rows.
    alike = marked.groupBy("text_key", "mask", "part", "good", "toxic").agg(F.count("*").alias("documents"), F.min(F.struct("id")).alias("least"))
    first = F.row_number().over(Window.partitionBy("text_key").orderBy("least", "part", "good", "toxic")) == 1
    placed = alike.withColumn("originals", first.cast("long"))
    split = placed.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("originals").alias("documents")),
        F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("documents") - F.col("originals")).alias("documents")))).alias("m"))
    n = F.col("m.documents")
    return split.select("part", "m.mask", n.alias("documents"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))


def audited_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of five text filters, lettered A to E, over every source of the documents."""
    masks = text_filter_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_orders(masks, "ABCDE")
