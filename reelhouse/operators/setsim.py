"""Exact set-similarity joins on gram sets, block by block.

The records of each side are dealt to blocks of bounded size, in order of how
many grams they hold. Two sets with Jaccard index at least ``t`` differ in size
by a factor of at most ``1 / t``, so only blocks whose sizes lie that close meet.
One task compares two blocks: it looks up each left record's grams in an
inverted index of the right block and counts the hits of every right record,
which is the size of the intersection (ScanCount; Li, Lu and Lu, ICDE 2008).

Only pairs that reach the threshold leave a task, so nothing is shuffled for
records that merely share common grams, and no task holds more than two blocks.
A search for the best few partners keeps only these of each block. Thresholds
are fractions, so that every test is exact integer arithmetic.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import cut, dealt

# Records in one block: a task holds two blocks.
BLOCK = 32768


def _in_blocks(records: DataFrame, key: str) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """The records with grams as ``key, grams, block``, and the least and greatest set size in each block."""
    sized = cut(records.where(F.size("grams") > 0).select(key, "grams", F.size("grams").alias("n")))
    before, places, spans = 0, [], {}
    for n, count in sorted(tuple(r) for r in sized.groupBy("n").count().collect()):
        places.append((n, before, count))
        for block in range(before // BLOCK, (before + count - 1) // BLOCK + 1):
            spans[block] = (spans.get(block, (n, n))[0], n)
        before += count
    places = records.sparkSession.createDataFrame(places, "n int, before long, count long")
    place = F.col("before") + F.pmod(F.xxhash64(key), F.col("count"))
    return sized.join(F.broadcast(places), "n").select(key, "grams", F.floor(place / BLOCK).cast("int").alias("block")), spans


def _compare(left: pa.Table, right: pa.Table, left_key: str, right_key: str, t: Fraction, limit: int | None, ties: bool) -> pa.Table:
    """The pairs of two blocks with Jaccard index at least ``t``, or each left record's ``limit`` best."""
    right = right.sort_by(right_key)
    lists = [left["_xg"].combine_chunks(), right["_yg"].combine_chunks()]
    codes = pa.concat_arrays([x.flatten() for x in lists]).dictionary_encode()
    grams = codes.indices.to_numpy()
    nl, nr = [pc.list_value_length(x).to_numpy() for x in lists]
    ends = np.cumsum(nl)
    query, held = grams[: ends[-1]], grams[ends[-1] :]
    # The right records that hold each gram, one gram after another.
    holders = np.repeat(np.arange(len(nr)), nr)[np.argsort(held, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=len(codes.dictionary)))]).tolist()

    # J >= t needs an overlap of at least t / (1 + t) * (|l| + |r|).
    both = t.numerator + t.denominator
    needed = {n: -(-t.numerator * (nr.astype(np.int64) + n) // both) for n in set(nl.tolist())}
    found = []
    for i, (end, n) in enumerate(zip(ends.tolist(), nl.tolist())):
        hits = [holders[bounds[g] : bounds[g + 1]] for g in query[end - n : end].tolist()]
        shared = np.bincount(np.concatenate(hits), minlength=len(nr))
        near = np.flatnonzero(shared >= needed[n])
        if not len(near):
            continue
        jaccard = shared[near] / (n + nr[near] - shared[near])
        if limit is not None and len(near) > limit:
            last = np.partition(jaccard, -limit)[-limit]
            best = jaccard >= last
            if not ties:
                level = np.flatnonzero(jaccard == last)
                best[level[limit - np.count_nonzero(jaccard > last) :]] = False
            near, jaccard = near[best], jaccard[best]
        found.append((np.full(len(near), i), near, jaccard))
    i, j, jaccard = [np.concatenate(x) for x in zip(*found)] if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
    return pa.table({left_key: left[left_key].take(pa.array(i)), right_key: right[right_key].take(pa.array(j)), "jaccard": jaccard})


def _meetings(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, t: Fraction, limit: int | None = None, ties: bool = True, alike: bool = False
) -> DataFrame:
    """What every two blocks of close sizes have in common: ``left_key, right_key, jaccard``.

    If both sides are ``alike``, holding the same records, each pair comes in one order only.
    """
    (a, a_sizes), (b, b_sizes) = _in_blocks(left, left_key), _in_blocks(right, right_key)
    close = [(i, j) for i, (lo, hi) in a_sizes.items() for j, (least, most) in b_sizes.items() if most >= t * lo and least * t <= hi and (i <= j or not alike)]
    halved = {k for k, (i, j) in enumerate(close) if alike and i == j}
    meetings = left.sparkSession.createDataFrame([(i, j, k) for k, (i, j) in enumerate(close)], "a int, b int, meeting int")
    x = a.join(F.broadcast(meetings), F.col("block") == F.col("a")).select(F.col("meeting").alias("_x"), left_key, F.col("grams").alias("_xg"))
    y = b.join(F.broadcast(meetings), F.col("block") == F.col("b")).select(F.col("meeting").alias("_y"), right_key, F.col("grams").alias("_yg"))

    def compare(meeting: tuple[pa.Scalar, ...], p: pa.Table, q: pa.Table) -> pa.Table:
        pairs = _compare(p, q, left_key, right_key, t, limit, ties)
        return pairs.filter(pc.less_equal(pairs[left_key], pairs[right_key])) if meeting[0].as_py() in halved else pairs

    kinds = [f"`{k}` {side.schema[k].dataType.simpleString()}" for k, side in ((left_key, left), (right_key, right))]
    return dealt(x, "_x").groupBy("_x").cogroup(dealt(y, "_y").groupBy("_y")).applyInArrow(compare, ", ".join([*kinds, "jaccard double"]))


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    left_key: str = "lkey",
    right_key: str = "rkey",
) -> DataFrame:
    """All pairs with Jaccard index at least ``threshold``.

    ``left`` has ``left_key, grams`` and ``right`` has ``right_key, grams``,
    each ``grams`` a set without repeats; records with no grams take part in
    no pair. Returns ``left_key, right_key, jaccard``.
    """
    return _meetings(left, right, left_key, right_key, threshold)


def most_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    limit: int,
    left_key: str = "lkey",
    right_key: str = "rkey",
    ties: bool = True,
) -> DataFrame:
    """The pairs of ``similar_pairs`` that hold each left record's ``limit`` best partners.

    Partners as similar as the last one are included; without ``ties`` the smallest
    right keys win, and no left record has more than ``limit`` partners.
    """
    pairs = _meetings(left, right, left_key, right_key, threshold, limit, ties)
    place = F.rank().over(Window.partitionBy(left_key).orderBy(F.desc("jaccard"), *([] if ties else [right_key])))
    return pairs.withColumn("_k", place).where(F.col("_k") <= limit).drop("_k")


def self_similar_pairs(records: DataFrame, key: str, threshold: Fraction) -> DataFrame:
    """Pairs of one table's records with ``key_a < key_b`` and Jaccard at least ``threshold``.

    Records with the same grams are compared once and stand for each other.
    """
    held = cut(records.select(key, F.array_sort("grams").alias("grams"))).where(F.size("grams") > 0)
    first = held.groupBy("grams").agg(F.min(key).alias("_set"))
    member = cut(held.join(first, "grams").select(key, "_set"))
    a, b = [first.select(F.col("_set").alias(c), "grams") for c in ("_set_a", "_set_b")]
    pairs = _meetings(a, b, "_set_a", "_set_b", threshold, alike=True)
    a, b = [member.select(F.col(key).alias(f"_{x}"), F.col("_set").alias(f"_set_{x}")) for x in "ab"]
    met = pairs.join(a, "_set_a").join(b, "_set_b").where("_set_a <> _set_b or _a < _b")
    return met.select(F.least("_a", "_b").alias(f"{key}_a"), F.greatest("_a", "_b").alias(f"{key}_b"), "jaccard")


# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
