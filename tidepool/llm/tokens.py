"""Token ids of many texts by a ``tokenizers`` vocabulary file, with each distinct word encoded once.

Texts are cut where the vocabularies' own pre-tokenizers always cut: before
white space that follows a word, and between a letter or digit and an ASCII
symbol other than the apostrophe.  The ids of a text are then those of its cuts in a row, so a cache of
cuts gives the library's ids at a fraction of its time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidepool.llm.worker import kept

CUTS = re.compile(r"\s*[^\W_]++(?=[!-&(-/:-@\[-^`{-~])|\s*\S+|\s+")
# White space to Python's ``re`` but not to the tokenizers' patterns.
ODD_SPACE = re.compile("[\x1c-\x1f]")
PLAIN_WORD = re.compile(r"[ \n][^\W\d_]+")
# Words that say more of the white space around them than that it is one space.
SPOILING = r"^$|^[\s\pZ\x0b\x{85}]|[\s\pZ\x0b\x{85}]$|[\x1c-\x1f]"
WORDS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def strings(values: pa.Array) -> list[str]:
    """Python strings of an Arrow array, sooner than by ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class Cache(dict):
    """Values by key, computed for all missing keys of a call at once; emptied when it exceeds ``limit``."""

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def values_of(self, keys: list) -> list:
        missing = [k for k in set(keys) if k not in self]
        if len(self) + len(missing) > self.limit:
            self.clear()
            missing = list(set(keys))
        self.update(zip(missing, self.compute(missing), strict=True))
        return list(map(self.__getitem__, keys))


class IdEncoder:
    """Token ids as little-endian unsigned 32-bit bytes, equal to the library's without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.by_end = bool(suffix)
        self.edge = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.edge[[i for t, i in vocab.items() if (t.endswith(suffix) if suffix else t.startswith(("Ġ", "Ċ")))]] = True
        self.cache = Cache(self._encode_cuts)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of letters after one space or line feed, encoded together and parted at the tokens that begin or end a word."""
        out: list[bytes] = []
        groups = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False),
                            strict=True):
            ids = np.array(e.ids, dtype="<u4")
            at = np.flatnonzero(self.edge[ids])
            if len(at) != len(group):
                out += self._encode_each(group)
                continue
            ends = at + 1 if self.by_end else np.append(at[1:], len(ids))
            raw, start = ids.tobytes(), 0
            for end in (4 * ends).tolist():
                out.append(raw[start:end])
                start = end
        return out

    def _encode_cuts(self, cuts: list[str]) -> list[bytes]:
        plain = [bool(PLAIN_WORD.fullmatch(c)) for c in cuts]
        words = iter(self._encode_words([c for c, p in zip(cuts, plain, strict=True) if p]))
        others = iter(self._encode_each([c for c, p in zip(cuts, plain, strict=True) if not p]))
        return [next(words if p else others) for p in plain]

    def _encode_by_cuts(self, texts: list[str]) -> list[bytes]:
        whole = self.cache.get
        out = list(map(whole, texts))
        new = [i for i, ids in enumerate(out) if ids is None]
        cuts = [[texts[i]] if ODD_SPACE.search(texts[i]) else CUTS.findall(texts[i]) for i in new]
        values = self.cache.values_of([c for own in cuts for c in own])
        start = 0
        for i, own in zip(new, cuts, strict=True):
            out[i] = b"".join(values[start:start + len(own)])
            start += len(own)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.

        Arrow splits the texts at their spaces and finds the distinct words, so that only
        these are looked up.  Texts with other white space beside a space are cut by
        expression instead.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        ends, found = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        words, at = found.dictionary, found.indices
        space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
        # A full stop or comma after a letter or digit stands for itself, so "word" and "word," are one entry.
        stops = [pc.match_substring_regex(words, rf"[\pL\pN]\{stop}$") for stop in ".,"]
        bare = pc.if_else(pc.or_(*stops), pc.utf8_slice_codeunits(words, 0, -1), words)
        bare = pc.binary_join_element_wise(space, bare, nothing).dictionary_encode()
        values = pa.array(self._encode_by_cuts(strings(bare.dictionary)), pa.large_binary()).take(bare.indices)
        stop, comma, none = (pa.scalar(v, pa.large_binary()) for v in (*self._encode_by_cuts([".", ","]), b""))
        after = pc.if_else(stops[0], stop, pc.if_else(stops[1], comma, none))
        ids = pc.binary_join_element_wise(values, after, none).take(at)

        starts, raw = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2] or b"")
        # A text's first word has no space before it.
        heads = self._encode_by_cuts(strings(words.take(at.take(pa.array(ends[:-1])))))
        out = [head + raw[a:b] for head, a, b in zip(heads, starts[ends[:-1] + 1].tolist(), starts[ends[1:]].tolist(), strict=True)]
        spoiling = pc.match_substring_regex(words, SPOILING).to_numpy(zero_copy_only=False)[at.to_numpy()]
        spoiled = np.flatnonzero(np.logical_or.reduceat(spoiling, ends[:-1])).tolist() if texts else []
        for i, own in zip(spoiled, self._encode_by_cuts([texts[i] for i in spoiled]), strict=True):
            out[i] = own
        return out


def id_encoder(path: str) -> IdEncoder:
    """One encoder a Python worker, kept between tasks."""
    return kept("token ids", path, lambda: IdEncoder(path))
