"""Words of whole text columns as numpy arrays: where they lie and a 64-bit hash of each.

A batch of texts is one UTF-8 buffer.  Word characters are decided byte by byte, which
is exact for classes that take all of U+0080 and above or none of it, so a batch of any
mix of lengths costs a fixed number of array passes and no Python per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MASK = np.zeros(256, bool)

#: Letters, digits and everything beyond ASCII (punctuation ends a word).
ALNUM = MASK.copy()
ALNUM[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True

#: Everything but white space.
NOT_SPACE = ~MASK
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_MULTIPLIER, _BLOCK)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), _BLOCK)


@dataclass
class Words:
    """Words of a batch of texts, in order.

    data: the lower-cased bytes of all texts; start, end: each word's bytes in it;
    hashes: 64 bits a word; first: the index of each text's first word, and the total.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Lower-case A-Z and find the runs of bytes that is_word marks, within each text."""
    raw, at = text_bytes(texts)
    data = LOWER[raw]
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = at[:-1][np.diff(at) > 0]
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, _hash_spans(data, start, end), np.searchsorted(start, at))


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from running sums over blocks of bytes.

    Sums restart in every block, so the tables of powers stay small; a word that runs on
    into later blocks adds up its parts.
    """
    out = np.zeros(len(start), np.uint64)
    for low in range(0, len(data), _BLOCK):
        part = data[low:low + _BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)], out=sums[1:])
        a = np.searchsorted(end, low, "right")
        b = np.searchsorted(start, low + len(part), "left")
        s, e = start[a:b] - low, np.minimum(end[a:b] - low, len(part))
        inner = np.maximum(s, 0)
        piece = (sums[e] - sums[inner]) * _DOWN[inner]
        if b > a and s[0] < 0:
            # The part before this block had -s[0] bytes.
            piece[:1] *= np.uint64(pow(_MULTIPLIER, int(-s[0]), 1 << 64))
        out[a:b] += piece
    return mix(out ^ (end - start).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive words, across text borders; see starts_within."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_MULTIPLIER) + hashes[i:i + n]
    return mix(out)


def starts_within(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes at which k words of one text follow, and the text of each."""
    n = np.maximum(np.diff(first) - k + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    before = np.cumsum(n) - n
    return np.arange(n.sum()) + np.repeat(first[:-1] - before, n), text
