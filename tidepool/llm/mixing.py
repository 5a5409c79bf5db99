"""Mixes sources to target weights by drawing fixed-length blocks of words.

Every source is one long run of words, cut into blocks of equal length.  Output
shards draw how many blocks each source gives them from a multinomial
distribution; a source's draws, counted over all shards, run through a
pseudorandom permutation of its block numbers, pass after pass, and are joined to
the blocks by number.  No shard needs to know another, reruns agree, and no block
is taken again before all others of its source were.

The multinomial draws are stratified: each of a shard's slots draws within its
own equal part of the unit interval.  The expected counts stay the same and the
counts stray by a block or so, where independent draws would stray by the square
root of their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.llm.components import stored
from tidepool.llm.words import words_of
from tidepool.sources.tables import read_table

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
SHARDS_PER_TASK, MAX_TASKS = 16, 20_000
MAX_REPEATS = 3
PERMUTATION_ROUNDS = 12
BUCKET_ROWS = 2000
SEED = 7


def target_sizes(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                 max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source: all sizes' sum, shared by weight.

    No target exceeds ``max_repeats`` times its source's size; what is above is
    shared anew by weight among the others until none is above.
    """
    left, targets, open_sources = float(sum(sizes.values())), {}, dict(sizes)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = [s for s, size in open_sources.items() if left * weights[s] / weight > max_repeats * size]
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        for s in full:
            targets[s] = float(max_repeats * open_sources.pop(s))
        left = float(sum(sizes.values())) - sum(targets.values())
    return targets


def permuted(number: Column, count: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 .. count-1 for each key, by swap-or-not rounds."""
    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) + count - x, count)
        chosen = F.xxhash64(F.greatest(x, partner), key, step, F.lit(1)).bitwiseAND(F.lit(1)) == 1
        return F.when(chosen, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), number, swap)


def _drawn_blocks(spark: SparkSession, sources: list[dict], block_words: int) -> DataFrame:
    """``source_no``, ``block`` and ``pass`` of every slot of every ``shard``."""
    expected = [s["target"] * s["blocks"] / s["size"] if s["size"] else 0.0 for s in sources]
    slots = round(sum(expected))
    bounds, below = [], 0.0
    for source, n in zip(sources, expected, strict=True):
        if n:
            bounds.append((source["source_no"], source["blocks"], below / sum(expected), min(1.0, (below + n) / sum(expected))))
            below += n
    if not slots:
        return spark.createDataFrame([], "shard long, source_no int, block long, pass long")
    # The last bound is 1 whatever the rounding of the sums.
    bounds[-1] = (*bounds[-1][:3], 1.0)
    shards = -(-slots // SHARD_SLOTS)
    own = F.least(F.lit(SHARD_SLOTS), F.lit(slots) - F.col("shard") * SHARD_SLOTS)

    def drawn_below(share: Column) -> Column:
        """Slots of the shard whose draw is below ``share``: all of the lower strata, and perhaps that of the bound."""
        stratum = F.floor(share * own)
        draw = F.pmod(F.xxhash64(F.lit(SEED), F.col("shard"), stratum), F.lit(1 << 30)) / float(1 << 30)
        return stratum + F.when(draw < share * own - stratum, 1).otherwise(0)

    shares = F.array(*(F.struct(F.lit(no).alias("source_no"), F.lit(blocks).cast("long").alias("blocks"), F.lit(low).alias("low"),
                                F.lit(high).alias("high")) for no, blocks, low, high in bounds))
    counts = (spark.range(shards).withColumnRenamed("id", "shard").select("shard", F.explode(shares).alias("s"))
              .select("shard", "s.source_no", "s.blocks", (drawn_below(F.col("s.high")) - drawn_below(F.col("s.low"))).alias("n"))
              .filter("n > 0"))
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # These few rows become many slots: a fixed number of tasks, or adaptive execution would join them into one.
    tasks = min(MAX_TASKS, -(-shards // SHARDS_PER_TASK))
    counts = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).repartition(tasks, "shard", "source_no")
    drawn = counts.select("shard", "source_no", "blocks", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
    drawn = drawn.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).filter(F.col("pass") < MAX_REPEATS)
    block = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(SEED), "source_no", "pass"))
    return drawn.select("shard", "source_no", block.alias("block"), "pass")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``text_key`` (a hash of the text), ``source`` and ``size`` in words, stored for the steps that follow."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(source_col).alias("source"),
                       F.size(words_of(F.col(text_col))).cast("long").alias("size"))
    return stored(rows, fresh_work_dir(docs.sparkSession, "mixing"), "sizes")


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words in each source, sources in the order of their code points and null last."""
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    return {s: sizes[s] for s in sorted(sizes, key=lambda s: (s is None, s or ""))}


def mix_sources(sized: DataFrame, weights: Mapping[str | None, float],
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in their source, and the pieces of them that the mix takes.

    ``sized`` comes from ``sized_documents``.  Documents: ``id``, ``text_key``,
    ``source``, ``size``, ``source_size``, ``target``, ``source_no`` and ``start`` (the
    source's words before it).  Pieces: ``shard``, ``source_no``, ``start``, ``pass``,
    ``first`` (the document's words before the piece) and ``words``; ``source_no``
    and ``start`` name the document.  Empty texts are in no piece; repeated rows are
    documents of their own.
    """
    spark, folder = sized.sparkSession, fresh_work_dir(sized.sparkSession, "mixing")
    sizes = source_sizes(sized)
    targets = target_sizes(sizes, weights)
    sources = [{"source": s, "source_no": no, "size": size, "target": targets[s], "blocks": math.ceil(size / block_words)}
               for no, (s, size) in enumerate(sizes.items())]
    known = spark.createDataFrame([(s["source"], s["source_no"], s["size"], s["target"]) for s in sources],
                                  "known string, source_no int, source_size long, target double")

    # Running sums in two steps, over buckets and within them, so that no task meets a whole source.
    buckets = max(1, -(-sized.count() // BUCKET_ROWS))
    rows = (sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("known"))).drop("known")
            .withColumn("bucket", F.pmod(F.xxhash64("id", "text_key"), F.lit(buckets))))
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_no", "bucket").orderBy("id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(sums, ["source_no", "bucket"])
              .withColumn("start", F.col("start") + F.col("before")).drop("bucket", "before"))
    placed = stored(placed, folder, "documents")

    end = F.col("start") + F.col("size")
    covered = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    parts = placed.filter("size > 0").select("source_no", "start", end.alias("end"), F.explode(covered).alias("block"))
    drawn = _drawn_blocks(spark, sources, block_words)
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    words = F.least(F.col("end"), (F.col("block") + 1) * block_words) - first
    # Estimates do not see how many rows an exploded sequence has; without the hint a large side could be broadcast.
    pieces = drawn.hint("merge").join(parts, ["source_no", "block"]).select("shard", "source_no", "start", "pass", (first - F.col("start")).alias("first"),
                                                             words.alias("words"))
    return placed, pieces


def cyclic_weights(sources: Iterable[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the sources."""
    return {s: float(1 + i % 3) for i, s in enumerate(sources)}


def mixed_texts(docs: DataFrame, weigh: Callable[[Iterable[str | None]], Mapping[str | None, float]] = cyclic_weights,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents: for each pass over a document one row with the words taken, other columns unchanged.

    ``weigh`` gives each source's weight from their names, which come in order.
    """
    sized = sized_documents(docs, id_col, text_col, source_col)
    placed, pieces = mix_sources(sized, weigh(source_sizes(sized)))
    passes = (pieces.groupBy("source_no", "start", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("taken"))
              .join(placed.filter("size > 0").select("source_no", "start", "id", "text_key"), ["source_no", "start"]))
    passes = passes.select(F.col("id").alias("mixed_id"), F.col("text_key").alias("mixed_key"), "taken")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    rows = rows.dropDuplicates(["id", "key"])
    mixed = rows.join(passes, F.col("id").eqNullSafe(F.col("mixed_id")) & (F.col("key") == F.col("mixed_key")))
    # Each word with the white space before it, so that a text taken whole stays as it was.
    words = F.regexp_extract_all(F.col(f"row.{text_col}"), F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))

    def joined(own: Column) -> Column:
        return F.array_join(F.flatten(F.transform("taken", lambda t: F.slice(own, (t["first"] + 1).cast("int"), t["words"].cast("int")))), "")

    text = F.element_at(F.transform(F.array(words), joined), 1)  # inside an array the words are found once, not for each piece
    return mixed.withColumn("mixed_text", text).select(
        *(F.col("mixed_text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    placed, pieces = mix_sources(sized, cyclic_weights(source_sizes(sized)))
    taken = pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    filled = placed.filter("size > 0").join(taken, ["source_no", "start"], "left")
    return filled.unionByName(placed.filter("size = 0"), allowMissingColumns=True).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
