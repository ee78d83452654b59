"""Words and word sequences of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These bytes never occur inside a longer UTF-8
character, so the work is done on the bytes of a whole Arrow column with numpy,
without making a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_TAIL = np.isin(np.arange(256), list(b",."))
_ALNUM = np.array([bytes([x]).isalnum() for x in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, _U), np.full(n, inverse, _U)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words of the texts of one Arrow column.

    ``hashes`` holds one value per word of all texts in order, ``first`` the
    index of each text's first word (and the total at its end), and ``starts``
    and ``ends`` the words' byte positions in ``data``. A null text has no words.
    With ``bare``, a comma or full stop after an ASCII letter or digit at a word's end
    is kept out of the word; ``tails`` holds that byte, or 0.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False, bare: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        size = int(at[-1] - at[0])
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if size else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        inside = ~_SEPARATOR[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < size)]  # a word never runs on into the next text
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        if bare:
            last, before = self.data[self.ends - 1], self.data[np.maximum(self.ends - 2, self.starts)]
            self.tails = np.where(_TAIL[last] & _ALNUM[before], last, 0)
            self.ends = self.ends - (self.tails > 0)
        self.hashes = self._hash(_VALUES[lower])

    def _hash(self, values: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), _U)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + _PIECE, "right")))
            base = self.starts[i]
            piece = values[self.data[base : self.ends[j - 1]]]
            up, down = _powers(max(_PIECE, len(piece)))
            sums = np.concatenate([np.zeros(1, _U), np.cumsum(piece * up[: len(piece)], dtype=_U)])
            s, e = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = (sums[e] - sums[s]) * down[s]
            i = j
        return mix(out)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, _U), np.zeros(0, np.int64)
        last = np.repeat(self.first[1:], self.counts())[:n]
        begin = np.flatnonzero(np.arange(n) + size <= last)
        return sequence_hash([self.hashes[begin + k] for k in range(size)]), begin


def sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    """One value for each row of equally long sequences; the length counts too."""
    out = np.full(len(parts[0]), len(parts), _U)
    for p in parts:
        out = out * _U(_BASE) + p
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or a single text."""
    for batch in batches:
        i, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for k, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(i, k - i)
                i, held = k, 0
            held += size
        if i < len(sizes):
            yield batch.slice(i)
