"""Words of whole texts as numpy arrays: positions, counts and 64-bit hashes without a loop over words.

A word is a run of bytes other than the ASCII blanks (space and \\t \\n \\v \\f \\r), so words never split a
UTF-8 character. Hashes are polynomials modulo 2^64 over seeded byte values; they depend on the word alone,
which makes them equal in every process and on every retry. Two different words or word runs share a hash with
a chance near 2^-60.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = " \t\n\v\f\r"
#: Java and Python regular expression of one word.
WORD = r"[^\x20\x09-\x0D]+"

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64 finalizer)."""
    x = np.asarray(x, _U).copy()
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BLANK = np.zeros(256, bool)
_BLANK[[ord(c) for c in BLANKS]] = True
_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U))


class _Polynomial:
    """Hashes of any range of a sequence from one running sum; the base is odd, so it has an inverse mod 2^64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, _U)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 1 << 16)
            self.powers, self.inverses = (np.concatenate([np.ones(1, _U), np.cumprod(np.full(size, b, _U))])
                                          for b in (self.base, self.inverse))

    def of_ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        total = np.zeros(len(values) + 1, _U)
        np.cumsum(values * self.powers[:len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverses[starts])


_BYTES, _RUNS = _Polynomial(0x9E3779B97F4A7C15), _Polynomial(0xD1342543DE82EF95)


@dataclass
class Words:
    """Words of consecutive texts; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return _BYTES.of_ranges(_BYTE_VALUE[self.data], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values; runs across texts are the caller's to leave out."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return _RUNS.of_ranges(hashes, starts, starts + length)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words that starts at each word ends inside the same text."""
    return np.arange(first[-1]) + length <= np.repeat(first[1:], np.diff(first))


def words_of(texts: pa.Array) -> Words:
    """Words of an Arrow string column; a null text has none."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    ink = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after_blank, before_blank = edge[:-1].copy(), edge[1:].copy()
    after_blank[1:] |= ~ink[:-1]
    before_blank[:-1] |= ~ink[1:]
    starts, stops = np.flatnonzero(ink & after_blank), np.flatnonzero(ink & before_blank) + 1
    return Words(data, offsets, starts, stops, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each has about ``most_bytes`` of text (one text at least): bounded numpy memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[[c for c in range(128) if not chr(c).isalnum()]] = ord(" ")


def fold(texts: pa.Array) -> pa.Array:
    """The texts with A-Z lower-cased and every other ASCII sign than letters and digits turned into a blank."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    if data is None:
        return texts
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, ends, pa.py_buffer(_FOLDED[np.frombuffer(data, np.uint8)])],
                                 offset=texts.offset)


def pieces(text: str, boundary: re.Pattern, most: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters, each cut before a match of ``boundary``."""
    at = 0
    while at < len(text):
        cut = boundary.search(text, at + most)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end
