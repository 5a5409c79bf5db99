"""Exact nearest vectors by inner product, with a three-phase uniform threshold.

The dimensions are cut into a few slices, so a score is a sum of slice scores and
each slice ranks the candidates by its own list.  (1) Every task sends, for each
query, the best scores among the heads of its lists; the k-th best of all is a
cutoff that no result can miss.  (2) A candidate that reaches the cutoff must
reach at least cutoff / slices in one list, so each task collects only entries
above this uniform threshold, and drops those whose missing slices cannot make up
the rest.  (3) The scores of what remains are completed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.sources.tables import read_table

SLICES = 4
QUERY_BLOCK = 4096
ROW_BLOCK = 2048
# Queries scored against a block of rows at once: with 2,048 rows and four slices, 32 MB of scores.
QUERY_STEP = 512
EXACT = float(1 << 53)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones with zeros at their end."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[tuple]:
    """First query, candidates' ids and slice scores (slice, query, row) of a few queries and candidates at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROW_BLOCK):
            part = batch.slice(at, ROW_BLOCK)
            rows = _matrix(part.column("vector"), queries.shape[1])
            width = rows.shape[1]
            q = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
            if width * np.abs(q).max(initial=0) * np.abs(rows).max(initial=0) >= EXACT:
                # Beyond what doubles hold exactly: Python's integers, for this block only.
                q, rows = (np.array([[int(x) for x in r] for r in m], dtype=object).reshape(m.shape) for m in (q, rows))
            cuts = np.linspace(0, width, SLICES + 1).astype(int)
            for first in range(0, len(q), QUERY_STEP):
                few = q[first:first + QUERY_STEP]
                yield first, part.column("id").to_numpy(), [few[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)]


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= floor)
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _clamped(scores: list) -> pa.Array:
    return pa.array([max(-(1 << 63), min((1 << 63) - 1, int(s))) for s in scores], pa.int64())


def local_scores(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[list]:
    """For each query its ``k`` best scores, highest first, among rows that head one of their slices' lists."""
    best = [[] for _ in query_ids]
    for first, rows, slices in _blocks(batches, queries):
        total = sum(slices[1:], slices[0])
        size = min(k + 1, len(rows))
        listed = [np.argpartition(-s, size - 1, axis=1)[:, :size].copy() for s in slices]
        for i in range(len(total)):
            at = np.unique(np.concatenate([top[i] for top in listed]))
            at = at[rows[at] != query_ids[first + i]]
            best[first + i] = sorted([*best[first + i], *total[i, at].tolist()], reverse=True)[:k]
    return best


def _search_block(candidates: DataFrame, ids: np.ndarray, matrix: np.ndarray, k: int) -> DataFrame:
    """Results of one block of queries: ``query`` (place in the block), ``vec_id`` and ``score``."""
    sent = candidates.sparkSession.sparkContext.broadcast((ids, matrix))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(q, s) for q, scores in enumerate(local_scores(batches, *sent.value, k)) for s in scores]
        yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in found], pa.int64()), _clamped([s for _, s in found])],
                                         names=["query", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    cut = (candidates.mapInArrow(heads, "query long, score long").withColumn("place", F.row_number().over(order))
           .filter(F.col("place") == k).select("query", "score").toArrow())  # one number for each query of the block
    cutoff = np.full(len(ids), -np.inf)
    cutoff[cut["query"].to_numpy()] = cut["score"].to_numpy()
    # A cutoff may round up on its way to a double; one step down keeps it safe.
    safe = candidates.sparkSession.sparkContext.broadcast(np.where(np.abs(cutoff) < EXACT, cutoff, np.nextafter(cutoff, -np.inf)))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        for first, rows, slices in _blocks(batches, queries):
            own, least = query_ids[first:first + QUERY_STEP], safe.value[first:first + QUERY_STEP]
            uniform = (least / SLICES)[:, None]
            known, missing = np.zeros_like(slices[0]), np.zeros(slices[0].shape)
            for s in slices:
                seen = s >= uniform
                known = known + np.where(seen, s, 0)
                missing += ~seen
            enough = (missing < SLICES) & (known + np.where(missing > 0, missing * np.maximum(uniform, -EXACT * EXACT), 0)
                                           >= least[:, None])
            out: list[tuple] = []
            for q in np.flatnonzero(enough.any(axis=1)).tolist():
                at = np.flatnonzero(enough[q] & (rows != own[q]))
                exact = sum((s[q, at] for s in slices[1:]), slices[0][q, at])
                top = _top(exact, rows[at], k)
                out += [(first + q, i, s) for i, s in zip(rows[at][top].tolist(), exact[top].tolist(), strict=True) if s >= least[q]]
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
                                              _clamped([o[2] for o in out])], names=["query", "vec_id", "score"])

    return candidates.mapInArrow(collect, "query long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all rows that have another id.

    ``is_query`` is a condition on ``id``; vectors hold whole numbers as doubles.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.  Rows with a null id, a null vector or a null or non-finite
    component take no part; shorter vectors count as if zeros followed; scores
    beyond a long are held at its ends.  A repeated row is a candidate, and a
    query, each time.  Queries are searched in blocks of 4,096, each of which
    passes over all rows, so that memory is bounded for any number of them.
    """
    spark, folder = vectors.sparkSession, fresh_work_dir(vectors.sparkSession, "nearest-vectors")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite))
    schema = "query_id long, rank int, vec_id long, score long"
    queries = rows.filter(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
    for block in range(blocks):
        own = queries.filter(F.col("block") == block).select("id", "vector").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids = own["id"].to_numpy()
        matrix = _matrix(pa.concat_arrays(own["vector"].chunks), 1)
        found = _search_block(rows, ids, matrix, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        ranked.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder + "/found")
    if not queries.isEmpty():
        return spark.read.schema(schema).parquet(folder + "/found")
    return spark.createDataFrame([], schema)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by the inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(x))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("embedding", finite).select("vec_id", steps.alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 50 == 0)
