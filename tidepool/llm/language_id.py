"""Language of a text by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent one-, two- and three-letter
sequences, spaces at word borders included.  A text gets the language whose
profile is nearest by the out-of-place measure: how far each of the text's own
most frequent sequences lies from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidepool.llm.batches import text_slices, texts_of, with_row
from tidepool.sources.tables import read_table

PROFILE_SIZE = 400
UNDETERMINED = "und"
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _LETTERS[0]


def n_grams(text: str) -> np.ndarray:
    """All one- to three-letter sequences of a text, as three 21-bit characters each; empty without letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype="<u4")
    letter = _letters()[codes]
    keep = letter | np.concatenate([[True], letter[:-1]])  # one space for every run of other signs
    codes = np.where(letter, codes, 32)[keep].astype(np.int64)
    if len(codes) < 3 and not letter.any():
        return np.zeros(0, dtype=np.int64)
    two = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != 32], two, two[:-1] << 21 | codes[2:]])


def most_frequent(text: str, size: int) -> np.ndarray:
    """The text's ``size`` most frequent sequences, most frequent first; ties go to the smaller one."""
    grams, counts = np.unique(n_grams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang``, ``gram`` and ``place`` (from 0) of each language's most frequent sequences over all ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                grams, n = np.unique(n_grams("\n".join(texts)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(n)], names=["lang", "gram", "n"])

    counts = docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("place", place).filter(F.col("place") < size).select("lang", "gram", "place")


def identify_language(docs: DataFrame, learn: Column | None = None, size: int = PROFILE_SIZE, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang", keep_columns: bool = False) -> DataFrame:
    """One row a document: its id, ``lang_pred`` and ``score``.

    Profiles come from all documents with a non-null language for which
    ``learn``, a condition on ``id``, holds; a prediction reads the text alone.
    ``score`` is 1 for a text that ranks its sequences as the profile does and 0 for
    one that shares none.  Ties go to the first language by name.  A text that is
    null or has no letter is ``und`` with a score of 0, as is every text if there is
    nothing to learn from.  Repeated rows are kept.  Other columns are not read, or
    come along in one struct column ``row`` with ``keep_columns``.
    """
    rows = with_row(docs, keep_columns, id=F.col(id_col), text=F.col(text_col), lang=F.col(lang_col))
    known = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (learn if learn is not None else F.lit(True)))
    profiles: dict[str, list[tuple[int, int]]] = {}
    # A few hundred rows a language, however many documents there are.
    for r in language_profiles(known.select("lang", "text"), size).collect():
        profiles.setdefault(r["lang"], []).append((r["gram"], r["place"]))
    langs = sorted(profiles)
    tables = [np.array(sorted(profiles[lang]), dtype=np.int64).T for lang in langs]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own = [most_frequent(t, size) for t in texts_of(batch)]
            lengths = np.array([len(g) for g in own])
            grams = np.concatenate(own)
            place = np.concatenate([np.arange(n) for n in lengths])
            ends = np.concatenate([[0], np.cumsum(lengths)])
            distances = np.ones((max(1, len(langs)), len(own)))
            for distance, (sequences, ranks) in zip(distances, tables, strict=False):
                at = np.minimum(np.searchsorted(sequences, grams), len(sequences) - 1)
                off = np.where(sequences[at] == grams, np.minimum(np.abs(ranks[at] - place), size), size)
                sums = np.concatenate([[0], np.cumsum(off)])
                distance[:] = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(1, lengths * size)
            best = distances.argmin(axis=0)
            known = (lengths > 0) & bool(langs)
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept), pa.array([langs[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]),
                pa.array(np.where(known, 1 - distances.min(axis=0), 0.0))], names=[*kept, "lang_pred", "score"])

    texts = rows.drop("lang")
    schema = StructType([*(f for f in texts.schema if f.name != "text"), StructField("lang_pred", StringType(), False),
                         StructField("score", DoubleType(), False)])
    return texts.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them and marked where held out."""
    fold = F.crc32(F.col("id").cast("string").cast("binary")) % 4
    found = identify_language(read_table(spark, data_dir, "documents"), fold != 2)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
