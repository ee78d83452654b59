"""Exact duplicates: texts that are equal once white space is deleted.

Each task puts its texts into a Patricia trie, so copies leave the task as one row.
Rows are then partitioned and sorted by length and content hash. Each run of equal
length and hash is a subtree of its own: it is compared byte by byte in a trie,
its owners are written out, and it is dropped, while Spark's sort keeps what is
still to come on disk. Copies take one row per task there, however many they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import pieces

SPACE = b" \t\n\x0b\x0c\r"
_TEXTS = "size long, hash binary, content binary, chars long, id long, copies long"


@dataclass
class Node:
    """An edge label and what follows it; ``owner`` is set where a text ends."""

    label: bytes = b""
    below: dict[int, Node] = field(default_factory=dict)
    owner: Owner | None = None


@dataclass
class Owner:
    """The best row of a text (most characters, then smallest id) and its number of copies."""

    hash: bytes
    content: bytes
    chars: int = -1
    id: int | None = None
    copies: int = 0

    def add(self, chars: int, row_id: int | None, copies: int) -> None:
        self.copies += copies
        rank = lambda c, i: (-c, i is None, i or 0)
        if self.chars < 0 or rank(chars, row_id) < rank(self.chars, self.id):
            self.chars, self.id = chars, row_id


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def find_or_add(root: Node, content: bytes, digest: bytes) -> Owner:
    node, rest = root, content
    while rest:
        child = node.below.get(rest[0])
        if child is None:
            child = node.below[rest[0]] = Node(rest)
        elif not rest.startswith(child.label):
            shared = common_prefix(child.label, rest)
            upper = Node(child.label[:shared], {child.label[shared]: child})
            child.label = child.label[shared:]
            node.below[rest[0]] = child = upper
        node, rest = child, rest[len(child.label) :]
    if node.owner is None:
        node.owner = Owner(digest, content)
    return node.owner


def _normal(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes]]:
    for text in batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist():
        content = text.translate(None, SPACE)
        yield content, hashlib.sha256(content).digest()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches, "text", 16 << 20):
        root, owners = Node(), {}
        lengths = pc.fill_null(pc.utf8_length(b.column("text")), 0).to_pylist()
        for (content, digest), chars, row_id in zip(_normal(b), lengths, b.column("doc_id").to_pylist()):
            owner = find_or_add(root, content, digest)
            owner.add(chars, row_id, 1)
            owners[id(owner)] = owner
        rows = [(len(o.content), o.hash, o.content, o.chars, o.id, o.copies) for o in owners.values()]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["size", "hash", "content", "chars", "id", "copies"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("size", "hash", "content", "chars", "id", "copies"))))
    done = []
    for _, run in groupby(rows, key=lambda r: r[:2]):
        root, owners = Node(), {}
        for _, digest, content, chars, row_id, copies in run:
            owner = find_or_add(root, content, digest)
            owner.add(chars, row_id, copies)
            owners[id(owner)] = owner
        done += [(o.hash, o.id, o.copies) for o in owners.values()]
        if len(done) >= 10_000:
            yield _batch(done)
            done = []
    yield _batch(done)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["hash", "keep_id", "group_size"])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches, "text", 16 << 20):
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([h for _, h in _normal(b)], pa.binary())], ["doc_id", "hash"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with the row that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space). The row with the most characters stays, then the one
    with the smallest id. A null text equals an empty one. Ids should be unique: rows
    that repeat an id are all marked as kept if one is. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = docs.mapInArrow(_texts, _TEXTS).repartition("size", "hash").sortWithinPartitions("size", "hash")
    owners = texts.mapInArrow(_owners, "hash binary, keep_id long, group_size long")
    return docs.mapInArrow(_hashes, "doc_id long, hash binary").join(owners, "hash").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("hash")).alias("text_sha256")
    )
