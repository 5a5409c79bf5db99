"""Toxicity of texts whose words may be disguised.

Writers hide words behind look-alike signs (``1d10t``), spaces (``i d i o t``) and
repeated letters (``idiiiot``).  This is treated as a noisy channel: every reading
of a suspect passage is a path through a lattice of letters, and the Viterbi
algorithm finds the likeliest one under a character model counted over the whole
corpus.  The restored text is then scored by the words and word beginnings that
labelled toxic texts have in several different contexts and others lack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidepool.config import fresh_work_dir
from tidepool.llm.batches import text_slices, texts_of, with_row
from tidepool.llm.components import stored
from tidepool.llm.tokens import Cache
from tidepool.llm.word_hashes import word_hashes
from tidepool.llm.worker import kept
from tidepool.sources.tables import read_table

# Signs and the letters that they stand in for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
SIGNS = re.escape("".join(LOOKALIKES))
SUSPECT = re.compile(
    r"(?<![^\W_])[^\W_](?:[ ._*-][^\W_]){2,}(?![^\W_])"  # single letters with a separator between them
    rf"|(?<!\S)(?=\S*[^\W\d_])(?=\S*[{SIGNS}]\S)\S+"  # a word with look-alike signs
    r"|(?<!\S)(?=\S*([^\W\d_])\1\1)\S+")  # a letter three times in a row
SPACED = re.compile(r"[^\W_](?:[ ._*-][^\W_])+")
SIGN_COST, SPACE_COST, REPEAT_COST = 1.0, 4.0, 0.5

MODEL_BITS = 18
PREFIXES = (3, 4, 5, 6)
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LABELLED_ROWS = 40_000


def _buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Table positions of the ``order`` characters that end at each character from the third on."""
    key = np.full(len(codes) - 2, order, dtype=np.uint64)
    for back in range(order):
        key = (key + codes[2 - back:len(codes) - back]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return ((key * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - MODEL_BITS)).astype(np.int64)


def _is_word_sign() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x30000)), dtype=bool, count=0x30000)


def character_counts(texts: DataFrame) -> np.ndarray:
    """How often each three characters, and each two before a third, occur in all of ``text``.

    Counts are kept in two tables of a fixed 2^18 places, summed in each task,
    then by Spark, so what reaches the driver does not grow with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _is_word_sign(), np.zeros(2 << MODEL_BITS, dtype=np.int64)
        for batch in text_slices(batches, max_bytes=1 << 20):
            codes = np.frombuffer(f"  {' '.join(texts_of(batch)).lower()} ".encode("utf-32-le"), dtype="<u4")
            codes = np.where(known[np.minimum(codes, len(known) - 1)], codes, 32).astype(np.uint64)
            total[:1 << MODEL_BITS] += np.bincount(_buckets(codes, 3), minlength=1 << MODEL_BITS)
            total[1 << MODEL_BITS:] += np.bincount(_buckets(np.roll(codes, 1), 2), minlength=1 << MODEL_BITS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

    rows = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found, total = rows.toArrow(), np.zeros(2 << MODEL_BITS, dtype=np.int64)
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    return total


class Restorer:
    """Restores disguised words by the likeliest path through their readings."""

    def __init__(self, counts: np.ndarray):
        self.triples, self.pairs = counts[:1 << MODEL_BITS], counts[1 << MODEL_BITS:]
        self.costs: dict[str, float] = {}
        self.cache = Cache(lambda spans: map(self.decode, spans), limit=200_000)

    def _cost(self, three: str) -> float:
        """Minus the log probability of the last of three characters after the first two."""
        known = self.costs.get(three)
        if known is None:
            codes = np.array([32 if not c.isalnum() else ord(c) for c in three], dtype=np.uint64)
            n = self.triples[_buckets(codes, 3)[0]]
            of = self.pairs[_buckets(np.roll(codes, 1), 2)[0]]
            known = self.costs[three] = float(-np.log((n + 0.01) / (of + 1)))
        return known

    @staticmethod
    def lattice(span: str) -> list[list[tuple[str, float]]]:
        """For each run of equal characters its readings and what they cost."""
        spaced, steps = bool(SPACED.fullmatch(span)), []
        for i, (c, run) in enumerate(groupby(span)):
            n = len(list(run))
            if spaced and i % 2 and n == 1 and not c.isalnum():
                steps.append([("", 0.0), (" ", SPACE_COST)])
            elif c.isalpha():
                steps.append([(c * n, 0.0)] if n < 3 else [(c, REPEAT_COST), (c * 2, REPEAT_COST)])
            else:
                steps.append([(c * n, 0.0), *((letter * k, SIGN_COST) for letter in LOOKALIKES.get(c, "")
                                              for k in {1, min(n, 2)})])
        return steps

    def decode(self, span: str) -> str:
        best = {"  ": (0.0, "")}
        for readings in [*self.lattice(span), [(" ", 0.0)]]:
            after: dict[str, tuple[float, str]] = {}
            for state, (cost, text) in best.items():
                for reading, extra in readings:
                    total, last = cost + extra, state
                    for c in reading:
                        total += self._cost(last + c)
                        last = last[1] + c
                    if last not in after or (total, text + reading) < after[last]:
                        after[last] = (total, text + reading)
            best = after
        return min(best.values())[1].rstrip(" ")

    def restore(self, text: str) -> str:
        """The text in lower case with its suspect passages in their likeliest reading."""
        text = text.lower()
        spans = [m.span() for m in SUSPECT.finditer(text)]
        if not spans:
            return text
        parts, at = [], 0
        for (start, end), read in zip(spans, self.cache.values_of([text[a:b] for a, b in spans]), strict=True):
            parts += [text[at:start], read]
            at = end
        return "".join([*parts, text[at:]])


def _restorer(counts: Broadcast) -> Restorer:
    """One restorer a Python worker, kept between tasks until there is another model."""
    model = kept("toxicity", "model", dict)
    if model.get("counts") is not counts:
        model.update(counts=counts, restorer=Restorer(counts.value))
    return model["restorer"]


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([t.encode() for t in texts], NOT_WORD, PREFIXES)


def word_evidence(labelled: DataFrame, counts: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings that speak for toxicity, sorted, and their log odds.

    ``labelled`` has ``text`` and ``toxic``.  In toxic texts a word counts once for
    each pair of neighbours, so copies of one text count once; in others it
    counts once a text.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _restorer(counts)
        for batch in text_slices(batches, max_bytes=1 << 20):
            features, first = _features([restorer.restore(t) for t in texts_of(batch)])
            near = np.pad(features[0], 1)
            context = near[:-2] * np.uint64(3) + near[2:]
            for toxic, a, b in zip(batch.column("toxic").to_pylist(), first[:-1], first[1:], strict=True):
                own = features[:, a:b]
                if toxic:
                    pairs = np.unique(np.stack([own.ravel(), np.tile(context[a:b], len(own))]), axis=1)
                else:
                    pairs = np.stack([u := np.unique(own), np.zeros_like(u)])
                pairs = pairs[:, pairs[0] != 0].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(pairs[0]), pa.array(pairs[1], mask=np.full(pairs.shape[1], not toxic)),
                    pa.array(np.full(pairs.shape[1], int(not toxic)), pa.int64())], names=["word", "context", "clean"])

    sizes = {bool(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    seen = (labelled.select("text", "toxic").mapInArrow(words, "word long, context long, clean long")
            .groupBy("word").agg(F.count_distinct("context").alias("contexts"), F.sum("clean").alias("clean")))
    odds = F.log((F.least("contexts", F.lit(toxic)) + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = seen.filter("contexts >= 2").select("word", odds.alias("odds")).filter(F.col("odds") > np.log(6)).toArrow()
    order = np.argsort(hashes := found["word"].to_numpy().view(np.uint64))
    return hashes[order], found["odds"].to_numpy()[order]


def _strongest(texts: list[str], hashes: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """For each text the log odds of its three strongest different words, 0 where it has fewer."""
    features, first = _features(texts)
    out = np.zeros((len(texts), 3))
    if not len(hashes):
        return out
    place = np.minimum(np.searchsorted(hashes, features), len(hashes) - 1)
    best = np.where(hashes[place] == features, odds[place], 0).max(axis=0)
    hits = np.flatnonzero(best)
    for text, own in groupby(hits.tolist(), key=lambda i: int(np.searchsorted(first, i, side="right")) - 1):
        top = sorted({features[0, i]: best[i] for i in own}.values(), reverse=True)[:3]
        out[text, :len(top)] = top
    return out


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.01] + [0.1] * evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, labelled_rows: int = LABELLED_ROWS,
                   id_col: str = "doc_id", text_col: str = "text", keep_columns: bool = False) -> DataFrame:
    """One row a document: its id and ``score``, the probability from 0 to 1 that it is toxic.

    ``labels`` has the id and ``toxic`` (0 or 1; null rows are left out).  The model
    learns from at most ``labelled_rows`` labelled documents, chosen by a hash of
    their id, among those for which ``learn``, a condition on ``id``, holds; every
    fourth of them sets the scale of the score and the others give the words.  The
    character model counts all of ``docs``.  A null or empty text scores like one
    without any toxic word; without labels, or with one kind only, every score is
    the share of toxic labels.  Repeated rows are kept.  Other columns are not read,
    or come along in one struct column ``row`` with ``keep_columns``.
    """
    spark = docs.sparkSession
    rows = with_row(docs, keep_columns, id=F.col(id_col), text=F.coalesce(F.col(text_col), F.lit("")))
    counts = spark.sparkContext.broadcast(character_counts(rows))

    chosen = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("boolean").alias("toxic")).dropna()
    chosen = (chosen.filter(learn if learn is not None else F.lit(True)).distinct()
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(labelled_rows))
    # Stored, as it is read several times and the join passes over all documents.
    labelled = stored(rows.select("id", "text").join(F.broadcast(chosen), "id"), fresh_work_dir(spark, "toxicity"), "labelled")
    scale = F.pmod(F.xxhash64("id", F.lit("scale")), F.lit(4)) == 0
    hashes, odds = word_evidence(labelled.filter(~scale), counts)
    lexicon = spark.sparkContext.broadcast((hashes, odds))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _restorer(counts)
        for batch in text_slices(batches, max_bytes=1 << 20):
            found = _strongest([restorer.restore(t) for t in texts_of(batch)], *lexicon.value)
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c) for c in found.T)],
                                             names=[*kept, *parts])

    def with_evidence(texts: DataFrame) -> DataFrame:
        kept = [f for f in texts.schema if f.name != "text"]
        return texts.mapInArrow(evidence, StructType([*kept, *(StructField(p, DoubleType(), False) for p in parts)]))

    parts = ["first", "second", "third"]
    sample = with_evidence(labelled.filter(scale).select("toxic", "text")).toArrow()
    toxic = sample["toxic"].to_numpy().astype(float)
    if 0 < toxic.sum() < len(toxic):
        found = np.column_stack([sample[p].to_numpy() for p in parts])
        weights = _calibrated(found, toxic).tolist()
    else:
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        weights = [float(np.log(share / (1 - share))), 0.0, 0.0, 0.0]
    logit = sum((F.col(p) * w for p, w in zip(parts, weights[1:], strict=True)), F.lit(weights[0]))
    return (with_evidence(rows).withColumn("score", 1 / (1 + F.exp(-logit))).drop(*parts)
            .withColumnRenamed("id", id_col))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them and marked where held out."""
    fold = F.crc32(F.col("id").cast("string").cast("binary")) % 5
    scores = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), fold != 0)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
