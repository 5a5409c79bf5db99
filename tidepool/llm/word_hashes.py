"""64-bit hashes of the words and word shingles of many texts at once, in NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  A word's hash is a polynomial
over its bytes, taken from running sums over a whole block of texts, so no
Python code runs for a single word.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)
BLOCK = 1 << 20
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES = [_powers(BASE, 1024), _powers(INVERSE, 1024)]


def _block_hashes(data: np.ndarray, spaces: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of ``data``, which ends with a space."""
    if len(_TABLES[0]) < len(data):
        _TABLES[:] = [_powers(BASE, 2 * len(data)), _powers(INVERSE, 2 * len(data))]
    edge = np.flatnonzero(np.diff(spaces[data], prepend=True))
    starts, ends = edge[::2], edge[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((LOWER[data] + np.uint64(1)) * _TABLES[0][:len(data)])])
    scale = _TABLES[1][starts]
    rows = [mix((sums[ends] - sums[starts]) * scale + (ends - starts).astype(np.uint64))]
    for n in prefixes:
        cut = np.minimum(starts + n, ends)
        rows.append(np.where(cut < ends, mix((sums[cut] - sums[starts]) * scale - np.uint64(n)), 0))
    return starts, np.stack(rows)


def word_hashes(texts: list[bytes], spaces: np.ndarray = IS_SPACE,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in order, and for each text the position of its first word (one more at the end).

    The first row has the hashes of whole words, the others those of their first
    ``prefixes`` bytes, 0 where the word is no longer than that.  ``spaces`` marks
    the bytes that part words.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros((1 + len(prefixes), 0), np.uint64)], 0
    while at < len(data):  # blocks end at a space, so that very long texts need no long tables
        end = min(at + BLOCK, len(data))
        while not spaces[data[end - 1]]:
            end += 1
        s, h = _block_hashes(data[at:end], spaces, prefixes)
        starts.append(s + at)
        hashes.append(h)
        at = end
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    return np.concatenate(hashes, axis=1), np.searchsorted(np.concatenate(starts), begins)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text, as hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    (words,), first = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for j in range(size):
        rolled = rolled * SHINGLE_BASE + words[j:j + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for w in words[a:b]:
                whole = whole * SHINGLE_BASE + w
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
