"""Pack tokenized documents into sequences of a fixed length.

Every partition keeps a fixed number of open windows. A document goes where it leaves
the least room; if it fits nowhere, its head fills up the fullest window, which is
written out, and its tail is placed again. What is left in the open windows at the end
of the partitions is merged in small groups. Only lengths decide, so a partition needs
the same memory however many documents it holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.session import staged
from reelhouse.llm.words import Words, pieces

WINDOWS = 32
MERGED_TOGETHER = 32
_CACHED_WORDS = 1_000_000
_AT_ONCE = 10_000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and set punctuation apart.

    For these a text's ids are those of its words one after the other, so each distinct
    word is tokenized once (case matters as little as to the tokenizer) and then looked up.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids
        if encode("Ab \n c1, d.") != [i for x in ("ab", "c", "1", ",", "d", ".") for i in encode(x)]:
            raise ValueError(f"{path}: white space, case or punctuation changes the tokens of a word")
        self.tail_ids = np.zeros(256, np.uint32)
        for x in b",.":
            self.tail_ids[x] = encode(chr(x))[0]
        self.clear()

    def clear(self) -> None:
        self.known, self.begin, self.length, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        data, found, lengths = words.data.tobytes(), [self.pool], []
        for k in range(0, len(at), _AT_ONCE):
            some = at[k : k + _AT_ONCE]
            texts = [data[s:e].decode() for s, e in zip(words.starts[some].tolist(), words.ends[some].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter((i for x in ids for i in x), np.uint32, int(lengths[-1].sum())))
        length = np.concatenate(lengths)
        begin = len(self.pool) + np.cumsum(length) - length
        self.pool = np.concatenate(found)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.begin, self.length = known[order], np.append(self.begin, begin)[order], np.append(self.length, length)[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text begins (and the last ends)."""
        words = Words(column, lower=True, bare=True)
        distinct, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_WORDS:
            self.clear()
        place = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[place] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            self._learn(words, distinct[new], at[new])
        place = np.searchsorted(self.known, distinct)[inverse]
        length, tail = self.length[place], words.tails > 0
        ends = np.cumsum(length + tail)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
        begin = ends - tail - length
        inner = np.ones(len(out), bool)
        inner[ends[tail] - 1] = False
        out[~inner] = self.tail_ids[words.tails[tail]]
        out[inner] = self.pool[np.repeat(self.begin[place] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))]
        return out, np.append(begin, len(out))[words.first] if len(begin) else np.zeros(len(words.first), np.int64)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Best fit with a fixed number of open windows; pieces are dictionaries of output columns."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.open: list[tuple[int, list[dict]]] = []

    def _close(self, pieces_: list[dict]) -> list[dict]:
        at = 0
        for p in pieces_:
            p |= {"sequence_id": self.next_id, "offset": at}
            at += p["length"]
        self.next_id += 1
        return pieces_

    def add(self, start: int, length: int, piece) -> Iterator[list[dict]]:
        """Place tokens ``start`` to ``start + length`` of a document; yields full sequences."""
        while length:
            free = [(self.size - used, k) for k, (used, _) in enumerate(self.open) if self.size - used >= length]
            if free:
                k = min(free)[1]
                n = length
            elif len(self.open) < self.most and length < self.size:
                self.open.append((0, []))
                k, n = len(self.open) - 1, length
            elif length >= self.size:
                yield self._close([piece(start, self.size)])
                start, length = start + self.size, length - self.size
                continue
            else:
                used, k = max((used, k) for k, (used, _) in enumerate(self.open))
                n = self.size - used
            used, held = self.open[k]
            held.append(piece(start, n))
            self.open[k] = used + n, held
            start, length = start + n, length - n
            if used + n == self.size:
                yield self._close(self.open.pop(k)[1])


def _merge(key: tuple[pa.Scalar, ...], table: pa.Table, size: int) -> pa.Table:
    """Place whole pieces, longest first, each where it leaves the least room."""
    rows = sorted(table.to_pylist(), key=lambda r: (-r["length"], r["doc_id"] is None, r["doc_id"] or 0, r["start"]))
    used: list[int] = []
    for r in rows:
        fits = [(size - u - r["length"], k) for k, u in enumerate(used) if u + r["length"] <= size]
        k = min(fits)[1] if fits else len(used)
        if not fits:
            used.append(0)
        r |= {"sequence_id": -1 - (key[0].as_py() << 32) - k, "offset": used[k]}
        used[k] += r["length"]
    return pa.Table.from_pylist(rows, table.schema)


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, windows: int = WINDOWS, keep_ids: bool = False) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``) and their place in sequences of at most ``size`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id``
    alone. Each id lies in exactly one piece. Returns ``doc_id``, ``start`` and ``length``
    in the document, ``ids_crc32`` of the piece's ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, and with ``keep_ids``
    the ``ids`` themselves. ``tokenizer`` is the path of a tokenizer file that every
    executor can read. Other columns are ignored; repeated rows are packed again.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer, done = Packer(size, windows, part << 32), []
        for b in pieces(batches, "text", 4 << 20):
            ids, first = _tokenizer(tokenizer).encode(b.column("text"))
            for doc_id, lo, hi in zip(b.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist()):
                own = np.append(ids[lo:hi], np.uint32(end_id)).astype("<u4")

                def piece(start: int, n: int) -> dict:
                    cut = own[start : start + n]
                    more = {"ids": cut.tolist()} if keep_ids else {}
                    return {"doc_id": doc_id, "start": start, "length": n, "ids_crc32": zlib.crc32(cut.tobytes()), "doc_tokens": len(own), "part": part, **more}

                for sequence in packer.add(0, len(own), piece):
                    done += sequence
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        yield pa.RecordBatch.from_pylist([p for _, held in packer.open for p in held], schema)

    names = [*(c.split()[0] for c in _PIECE.split(", ")), "part"]
    schema = pa.schema([(n, pa.int64()) for n in names] + ([("ids", pa.list_(pa.int64()))] if keep_ids else []))
    ddl = f"{_PIECE}, part long" + ", ids array<long>" * keep_ids
    placed = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, ddl), "packed")

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _merge(key, table, size)

    rest = placed.where("sequence_id is null").groupBy(F.floor(F.col("part") / MERGED_TOGETHER)).applyInArrow(merge, ddl)
    return placed.where("sequence_id is not null").unionByName(rest).drop("part")
