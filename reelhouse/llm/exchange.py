"""Find which keys of a corpus occur in several documents, and tell those documents.

Billions of small postings ``(key, document, note)`` travel as packed arrays: a
task sorts what it has gathered by target partition and sends one row for each
partition, so Spark shuffles under ten bytes a posting and the JVM handles few
rows. A second, smaller shuffle brings the answers together by document.

A key that very many documents hold doesn't meet in one task: a task answers by
itself whatever its own postings already settle, and passes on only the rest.
Both shuffles are ordinary Spark stages, so lost executors cost a recomputation.
A partition is sorted in memory; ``spark.sql.shuffle.partitions`` sets its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import mix

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]
_PACKED = "part int, answered boolean, keys binary, ids binary, notes binary"
_TYPES = {"keys": np.uint64, "ids": np.int64, "notes": np.int32, "numbers": np.int32}
_HELD = 1 << 20


class Frequency:
    """Answers each posting whose key at least two documents hold with their number.

    Numbers stop at ``most``: a larger number would be ``most`` for every document.
    A document posts a key once. Keys are cut to 48 bits to travel lighter, so a chance
    match can make a number too large: it must only decide what is compared later. The
    document's own note (any integer) comes back in ``notes``, the number in ``numbers``.
    """

    key_bytes = 6

    def __init__(self, most: int):
        self.most = most

    def early(self, p: Postings) -> tuple[np.ndarray, np.ndarray]:
        order, begin, length = _runs(p[0])
        rank = np.arange(len(order)) - np.repeat(begin, length)
        return order[rank < self.most], order[rank >= self.most]

    def final(self, p: Postings) -> tuple[np.ndarray, np.ndarray]:
        order, _, length = _runs(p[0])
        number = np.repeat(length, length)
        keep = number > 1
        return order[keep], np.minimum(number[keep], self.most).astype(np.int32)


class HeldEarlier:
    """Answers each posting whose key a document with a smaller id holds too."""

    key_bytes = 8
    most = 1

    def early(self, p: Postings) -> tuple[np.ndarray, np.ndarray]:
        order, begin, length = _runs(p[0])
        smallest = np.minimum.reduceat(p[1][order], begin) if len(order) else p[1]
        later = p[1][order] > np.repeat(smallest, length)
        return order[~later], order[later]

    def final(self, p: Postings) -> tuple[np.ndarray, np.ndarray]:
        _, later = self.early(p)
        return later, np.ones(len(later), np.int32)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together; begin and length of each run."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    begin = np.flatnonzero(np.concatenate([np.ones(min(1, len(k)), bool), k[1:] != k[:-1]]))
    return order, begin, np.diff(np.append(begin, len(k)))


def cut_keys(keys: np.ndarray, rule: Frequency | HeldEarlier) -> np.ndarray:
    """The keys as they come back in the answers of ``rule``."""
    return keys & np.uint64((1 << 8 * rule.key_bytes) - 1)


def _squeezed(x: np.ndarray) -> bytes:
    """Differences with their bytes sorted by rank: small steps compress to about a byte."""
    steps = np.diff(x, prepend=x.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _restored(data: pa.Buffer, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind)
    return np.cumsum(steps.ravel(), dtype=kind)


def _scatter(part: np.ndarray, answered: bool, columns: dict[str, np.ndarray], key_bytes: int) -> pa.RecordBatch:
    order = np.argsort(part, kind="stable")
    targets, begin = np.unique(part[order], return_index=True)
    cuts = np.append(begin, len(order))
    arrays = [pa.array(targets, pa.int32()), pa.array(np.full(len(targets), answered))]
    for name, values in columns.items():
        v = values[order]
        if name == "keys":
            v = v.view(np.uint8).reshape(-1, 8)[:, :key_bytes]
        pack = np.ndarray.tobytes if name == "keys" else _squeezed
        arrays.append(pa.array([pack(v[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", "answered", *columns])


def _whole_keys(data: pa.Buffer, key_bytes: int) -> np.ndarray:
    keys = np.zeros((len(data) // key_bytes, 8), np.uint8)
    keys[:, :key_bytes] = np.frombuffer(data, np.uint8).reshape(-1, key_bytes)
    return keys.view(np.uint64).ravel()


def _gathered(batches: Iterator[pa.RecordBatch], names: list[str], key_bytes: int) -> dict[bool, list[np.ndarray]]:
    got: dict[bool, list[list[np.ndarray]]] = {k: [[np.zeros(0, _TYPES[n])] for n in names] for k in (False, True)}
    for b in batches:
        flags = b.column("answered").to_pylist()
        for values, n in enumerate(names):
            for flag, x in zip(flags, b.column(n)):
                data = x.as_buffer()
                got[flag][values].append(_whole_keys(data, key_bytes) if n == "keys" else _restored(data, _TYPES[n]))
    return {k: [np.concatenate(x) for x in v] for k, v in got.items()}


def answers(
    docs: DataFrame, postings: Callable[[pa.RecordBatch], Iterator[Postings]], rule: Frequency | HeldEarlier
) -> DataFrame:
    """One row for each document with answered postings: ``id`` and packed ``keys``, ``notes`` and ``numbers``.

    ``postings`` makes the postings of a batch of ``docs``; keys must be well
    mixed 64-bit hashes. ``keys`` are unsigned 64-bit, the others signed 32-bit
    integers, all little-endian.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[pa.RecordBatch]:
            p = tuple(np.concatenate(x) for x in zip(*held))
            p = cut_keys(p[0], rule), *p[1:]
            for rows, answered in zip(rule.early(p), (False, True)):
                if len(rows):
                    keys, ids, notes = (x[np.sort(rows)] for x in p)
                    by = mix(ids.view(np.uint64)) if answered else keys
                    yield _scatter(((by >> np.uint64(16)) % np.uint64(parts)).astype(np.int32), answered, {"keys": keys, "ids": ids, "notes": notes}, rule.key_bytes)

        held, n = [], 0
        for b in batches:
            for p in postings(b):
                held.append(p)
                n += len(p[0])
                if n >= _HELD:
                    yield from packed()
                    held, n = [], 0
        if n:
            yield from packed()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = _gathered(batches, ["keys", "ids", "notes"], rule.key_bytes)
        rows, numbers = rule.final(got[False])
        known = got[True]
        keys, ids, notes = (np.concatenate([a[rows], b]) for a, b in zip(got[False], known))
        numbers = np.concatenate([numbers, np.full(len(known[0]), rule.most, np.int32)])
        if len(keys):
            order = np.argsort(ids, kind="stable")
            keys, ids, notes, numbers = (x[order] for x in (keys, ids, notes, numbers))
            part = ((mix(ids.view(np.uint64)) >> np.uint64(32)) % np.uint64(max(1, parts // 2))).astype(np.int32)  # answers are fewer
            yield _scatter(part, True, {"keys": keys, "ids": ids, "notes": notes, "numbers": numbers}, rule.key_bytes)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, notes, numbers = _gathered(batches, ["keys", "ids", "notes", "numbers"], rule.key_bytes)[True]
        order, begin, length = _runs(ids)
        step = 1000
        for i in range(0, len(begin), step):
            at = [order[b : b + n] for b, n in zip(begin[i : i + step], length[i : i + step])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[r[0]] for r in at], pa.int64())] + [pa.array([x[r].tobytes() for r in at], pa.binary()) for x in (keys, notes, numbers)],
                ["id", "keys", "notes", "numbers"],
            )

    return (
        docs.mapInArrow(send, _PACKED)
        .repartition(F.col("part"))
        .mapInArrow(answer, _PACKED + ", numbers binary")
        .repartition(F.col("part"))
        .mapInArrow(by_document, "id long, keys binary, notes binary, numbers binary")
    )
