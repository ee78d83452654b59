"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when the sets of their shingles (five words in a row, A to Z
lower-cased) have a similarity of at least 0.8. The join is exact:

1. Shingles that only one document holds can't be part of an overlap, so only the
   others, with their document frequency, are kept, and only documents for which
   they are enough (``exchange``). Equal sets are then joined as one.
2. Linked documents share a shingle among the rarest fifth of the larger set and the
   rarest ninth of the smaller one, its leading shingles. Documents that meet there are
   compared with one of them first, which settles most groups of near copies in one pass.
   A shingle that leads no set is left out, however many documents hold it.
3. What meets and isn't connected yet goes through an R-tree of count vectors.

Each shingle is hashed to one of 32 groups, and the group counts are a document's point.
The sum of the smaller coordinates bounds the overlap from above, for points as for the
boxes around them. Every pair of both steps has to pass that bound before its full sets
are compared.

Pairs within a connected group are never listed, so a group of any size costs about
as much as its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.exchange import Frequency, Postings, answers
from reelhouse.llm.words import Words, mix, pieces, sequence_hash
from reelhouse.session import cut

SHINGLE_WORDS = 5
PERCENT = 80
GROUPS = 32
LEAF = 16
BLOCK = 2000
_U = np.uint64


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle; a shorter text is one shingle, an empty one none."""
    hashes, begin = words.windows(size)
    text = np.searchsorted(words.first, begin, "right") - 1
    counts = words.counts()
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        text = np.append(text, short)
        hashes = np.append(hashes, sequence_hash([words.hashes[words.first[short] + k] for k in range(n)]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _postings(batch: pa.RecordBatch) -> Iterator[Postings]:
    for b in pieces([batch], "text"):
        ids = b.column("doc_id")
        text, hashes = shingle_sets(Words(b.column("text"), lower=True))
        known = np.asarray(ids.is_valid())[text]
        yield hashes[known], np.asarray(ids.fill_null(0))[text][known], np.zeros(int(known.sum()), np.int32)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles and a 128-bit fingerprint of each document's set."""
    for b in pieces(batches, "text"):
        text, hashes = shingle_sets(Words(b.column("text"), lower=True))
        sizes = np.bincount(text, minlength=b.num_rows)
        sums = [np.append(_U(0), np.cumsum(mix(hashes ^ _U(salt)), dtype=_U)) for salt in (1, 2)]
        end = np.cumsum(sizes)
        prints = [(s[end] - s[end - sizes]).view(np.int64) for s in sums]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(sizes), *map(pa.array, prints)], ["doc_id", "n", "p", "q"])


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted set, count vector and rarest shingles of each document; the first ``leading`` of these lead."""
    for b in batches:
        rows = []
        for key, number, n in zip(b.column("keys"), b.column("numbers"), b.column("n").to_pylist()):
            keys, at = np.unique(np.frombuffer(key.as_buffer(), _U), return_index=True)
            numbers = np.frombuffer(number.as_buffer(), np.int32)[at]
            needed = -(-n * PERCENT // 100)
            rare = max(0, len(keys) - needed + 1)  # shingles of this document alone come before all others
            leading = max(0, len(keys) + 1 - -(-n * 2 * PERCENT // (100 + PERCENT)))
            first = keys[np.lexsort((keys, numbers))[:rare]]
            groups = np.bincount((keys % _U(GROUPS)).astype(np.int64), minlength=GROUPS)
            rows.append((n, keys.tobytes(), groups.astype(np.int32).tobytes(), first.view(np.int64), leading))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int32()]
        yield pa.RecordBatch.from_arrays([b.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["id", "n", "keys", "point", "rare", "leading"])


def _stacked(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([np.frombuffer(x.as_buffer(), np.int32) for x in points]).reshape(-1, GROUPS)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        bound = np.minimum(_stacked(b.column("point_a")), _stacked(b.column("point_b"))).sum(axis=1)
        b = b.filter(pa.array(_enough(bound, np.asarray(b.column("n_a")) + np.asarray(b.column("n_b")))))
        keep = []
        for m, n, x, y in zip(b.column("n_a").to_pylist(), b.column("n_b").to_pylist(), b.column("keys_a"), b.column("keys_b")):
            both = np.concatenate([np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (m + n - shared))
        yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda x: sets.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "point", "keys")])
    fits = F.expr(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(fits).mapInArrow(_linked, "a long, b long")


class CountTree:
    """An R-tree over count vectors: boxes hold the largest coordinates and the smallest set size.

    A component with at least half of a box's rows gets a box of its own, so that a group
    that is connected already is passed over as a whole.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, parts: np.ndarray):
        self.points, self.sizes, self.parts = points, sizes, parts
        self.nodes: list[tuple[np.ndarray, int, int | None, np.ndarray, tuple[int, int] | None]] = []
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> int:
        below = None
        parts, counts = np.unique(self.parts[rows], return_counts=True)
        if len(rows) > LEAF:
            own = self.parts[rows] == parts[counts.argmax()]
            if len(parts) > 1 and 2 * counts.max() >= len(rows):
                halves = rows[own], rows[~own]
            else:
                widest = int(np.ptp(self.points[rows], axis=0).argmax())
                ordered = rows[np.argsort(self.points[rows, widest], kind="stable")]
                halves = ordered[: len(rows) // 2], ordered[len(rows) // 2 :]
            below = self._build(halves[0]), self._build(halves[1])
        only = int(parts[0]) if len(parts) == 1 else None
        self.nodes.append((self.points[rows].max(axis=0), int(self.sizes[rows].min()), only, rows, below))
        return len(self.nodes) - 1

    def pairs(self, other: CountTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of both trees whose overlap can be large enough, but for those of one component."""
        todo = [(self.root, other.root)]
        while todo:
            i, j = todo.pop()
            (high, least, only, rows, below), (high2, least2, only2, rows2, below2) = self.nodes[i], other.nodes[j]
            if only is not None and only == only2 or not _enough(np.minimum(high, high2).sum(), least + least2):
                continue
            if below and (not below2 or len(rows) >= len(rows2)):
                todo += [(k, j) for k in below]
            elif below2:
                todo += [(i, k) for k in below2]
            else:
                bound = np.minimum(self.points[rows][:, None], other.points[rows2][None]).sum(axis=2)
                a, b = np.nonzero(_enough(bound, self.sizes[rows][:, None] + other.sizes[rows2][None]))
                yield rows[a], rows2[b]


def _enough(overlap, sizes):
    return (100 + PERCENT) * overlap >= PERCENT * sizes


def _search(table: pa.Table) -> pa.Table:
    """Pairs of a leading and another row that may link and aren't connected yet."""
    ids, part, sizes = (np.asarray(table.column(c)) for c in ("id", "component", "n"))
    points = _stacked(table.column("point"))
    leads = np.asarray(table.column("leads"))
    sides = [np.flatnonzero(leads), np.flatnonzero(~leads)]
    found = [np.zeros((2, 0), np.int64)]
    if all(map(len, sides)):
        trees = [CountTree(points[s], sizes[s], part[s]) for s in sides]
        for a, b in trees[0].pairs(trees[1]):
            a, b = sides[0][a], sides[1][b]
            apart = (part[a] != part[b]) & (sizes[a] <= sizes[b])
            found.append(np.stack([ids[a[apart]], ids[b[apart]]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _meetings(rare: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of different components that meet at a shingle, in blocks of bounded size.

    Most rows of a hot shingle belong to one component. They needn't meet each other:
    its leading rows meet only the rows outside it, and other leading rows meet all.
    Copies of a row grow with the rows on the other side alone.
    """
    held = rare.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = held.groupBy("key", "component").agg(F.count("*").alias("rows"))
    mixed = counts.groupBy("key").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    main = F.expr("component = main")
    side = lambda when, of_main, leads: F.when(when, F.struct(of_main.alias("of_main"), F.lit(leads).alias("leads")))
    sides = F.array(side(F.col("leading"), main, True), side(F.lit(True), F.lit(False), False), side(~main, F.lit(True), False))
    sided = held.join(mixed.select("key", "main"), "key").select("key", "id", "component", F.inline(F.array_compact(sides)))
    sizes = sided.groupBy("key", "of_main").agg(F.count_if("leads").alias("leading"), F.count_if(~F.col("leads")).alias("others")).where("leading > 0 and others > 0")
    own, other = [F.ceil(F.when(F.col("leads") == first, F.col("leading")).otherwise(F.col("others")) / BLOCK) for first in (True, False)]
    blocks = sided.join(sizes, ["key", "of_main"]).withColumn("own", F.pmod(F.xxhash64("id"), own))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), other - 1)))
    left, right = [F.when(F.col("leads") == first, F.col("own")).otherwise(F.col("other")) for first in (True, False)]
    return blocks.select("key", "of_main", left.alias("left"), right.alias("right"), "id", "component", "leads")


def _unconnected(rare: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of different components that meet at a rare shingle and pass the bound."""
    members = _meetings(rare, parts).join(sets.select("id", "n", "point"), "id")
    return members.groupBy("key", "of_main", "left", "right").applyInArrow(_search, "a long, b long").distinct()


def _at_shingles(sets: DataFrame) -> DataFrame:
    """The rare shingles of each set, without those that lead none or that one set alone holds."""
    rare = sets.select("id", F.col("leading").alias("leads"), F.posexplode("rare").alias("at", "key")).select("id", "key", (F.col("at") < F.col("leads")).alias("leading"))
    pivots = rare.groupBy("key").agg(F.min(F.when(F.col("leading"), F.col("id"))).alias("pivot"), F.count("*").alias("rows"))
    return rare.join(pivots.where("rows > 1 and pivot is not null").drop("rows"), "key")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.
    A text without words has no shingles and links with nothing; neither does a row
    without an id, whose component is null. Other columns are ignored. Ids should be
    unique; rows that repeat an id and its text are returned as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    every = cut(docs.mapInArrow(_summaries, "doc_id long, n long, p long, q long"))
    copies = every.where("n > 0 and doc_id is not null").groupBy("p", "q", "n").agg(F.min("doc_id").alias("id"))
    shared = answers(docs, _postings, Frequency(64))
    sets = cut(
        shared.join(copies.select("id", "n"), "id").mapInArrow(_points, "id long, n long, keys binary, point binary, rare array<long>, leading int").where("size(rare) > 0")
    )
    rare = _at_shingles(sets)
    near = rare.where("id <> pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    first = cut(_verified(near, sets))
    rest = cut(_verified(_unconnected(rare.drop("pivot"), sets, components(first)), sets))
    parts = components(first.unionByName(rest))
    classes = copies.join(parts, "id", "left").select("p", "q", "n", F.coalesce("component", "id").alias("component_id"))
    return every.join(classes, ["p", "q", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
