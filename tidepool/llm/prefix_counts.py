"""Exact token counts of every prefix of a text, for a SentencePiece BPE vocabulary.

In BPE the encoding of a prefix that ends at a token border is the start of the
encoding of the whole, and two tokens stay apart exactly if the library keeps
them apart when it encodes just these two.  So one pass over a text finds, for
each prefix, its only possible last token, and its count is that of the prefix
before this token plus one.  Truncation points and token budgets are then
look-ups in the stored counts; no text is encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tidepool.llm.batches import text_slices, texts_of
from tidepool.llm.tokens import Cache, tokenizer_path
from tidepool.llm.worker import kept
from tidepool.sources.tables import read_table

SPACE = "▁"  # SentencePiece's sign for a space
BARRIER = "\n"  # in no piece of a supported vocabulary, so nothing merges across it
CHUNKS = re.compile(f"{BARRIER}|{SPACE}*[^{SPACE}{BARRIER}]+|{SPACE}+")
TOKEN_LIMIT = 4096


class PrefixCounter:
    """Token counts of all prefixes of the chunks between which no token reaches."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        m = self.model
        self.pieces = {m.id_to_piece(i) for i in range(m.get_piece_size())
                       if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        if any(BARRIER in p or SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("this vocabulary has pieces that reach over a word's start or a line's end")
        self.longest = max(map(len, self.pieces))
        self.apart: dict[tuple[str, str], bool] = {}
        self.cache = Cache(self._count, limit=700_000)

    def _stays(self, before: str, piece: str) -> bool:
        """Whether the library gives ``piece`` as one token, apart from the token before it."""
        if len(self.apart) > 500_000:
            self.apart.clear()
        found = self.model.encode(BARRIER + before + piece, out_type=str)[2:]
        self.apart[before, piece] = stays = found == ([before, piece] if before else [piece])
        return stays

    def _count(self, chunks: list[str]) -> list[bytes]:
        """For each chunk the counts of its prefixes of 1, 2, ... characters, as 32-bit integers.

        Sorted chunks begin like the one before them, whose prefixes then need no second look.
        """
        pieces, apart, longest = self.pieces, self.apart, self.longest
        found, before, last, counts = {}, "", [""], [0]
        for chunk in sorted(chunks):
            shared = len(commonprefix((before, chunk)))
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(chunk) + 1):
                for start in range(max(0, end - longest), end):
                    piece = chunk[start:end]
                    if piece in pieces:
                        stays = apart.get((last[start], piece))
                        if stays or stays is None and self._stays(last[start], piece):
                            last.append(piece)
                            counts.append(counts[start] + 1)
                            break
                else:  # a character outside the vocabulary: a token for each of its bytes
                    last.append("")
                    counts.append(counts[end - 1] + len(chunk[end - 1].encode()))
            found[chunk] = array("i", counts[1:]).tobytes()
            before = chunk
        return [found[c] for c in chunks]

    def prefixes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and counts: for each text, the counts of its prefixes of 0, 1, ... characters."""
        chunks = [CHUNKS.findall((" " + t).replace(" ", SPACE)) for t in texts]
        flat = [c for own in chunks for c in own]
        counts = np.frombuffer(b"".join(self.cache.values_of(flat)), dtype=np.int32)
        lengths = np.fromiter(map(len, flat), dtype=np.int64, count=len(flat))
        ends = np.cumsum(lengths)
        before = np.cumsum(counts[ends - 1], dtype=np.int64) - counts[ends - 1]
        own = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        first = np.cumsum(own) - own
        before -= np.repeat(before[first], own)
        counts = counts + np.repeat(before, lengths).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int32)
        counts[offsets[:-1]] = 0  # the empty prefix has no token, not even the added first space
        return offsets, counts


def _counter(path: str) -> PrefixCounter:
    return kept("prefix counts", path, lambda: PrefixCounter(path))


def prefix_token_counts(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: its id, ``n_bytes`` and ``prefix_tokens``.

    ``prefix_tokens[j]`` is the number of tokens of the text's first ``j``
    characters, for ``j`` from 0 to the text's length, so the last entry is the
    whole text's count.  A null text counts as empty (``[0]``); repeated rows and
    null ids are kept; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    schema = StructType([rows.schema["id"], rows.schema["n_bytes"],
                         StructField("prefix_tokens", ArrayType(IntegerType(), False), False)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path(model, folder))
        for batch in text_slices(batches):
            offsets, counts = counter.prefixes(texts_of(batch))
            prefixes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), prefixes],
                                             names=["id", "n_bytes", "prefix_tokens"])

    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """Length in characters of the longest prefix of at most ``budget`` tokens."""
    ends = F.transform(prefix_tokens, lambda n, j: F.when(n <= budget, j))
    return F.array_max(ends)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"))
    total = total_tokens(F.col("prefix_tokens")).cast("long")
    return counts.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > TOKEN_LIMIT).alias("over_limit"))
