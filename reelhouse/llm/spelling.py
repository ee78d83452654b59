"""Group spelling variants: words that differ by one letter inserted, deleted or replaced.

Every beginning of a word is a node of a trie over all words, and every ending a node of a
trie over the reversed words. A node's number is a hash of the letters that lead to it, so
all tasks number the same node alike. A word is entered under integer pairs (beginning,
ending): with one letter skipped between them, at each place, and with none. Two words that
differ in one letter meet where both skip it; a word with one letter more meets the other
where only the longer one skips. A meeting is checked on the letters, so an unlucky hash
changes nothing. At most one word for each letter of the alphabet meets at a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import mix, pieces
from reelhouse.session import staged

LEAST_LETTERS = 5
LEAST_COUNT = 3
TIMES_MORE_FREQUENT = 2

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_HELD = 1 << 20
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    for b in pieces(batches, "text"):
        for text in b.column("text").to_pylist():
            total.update(map(itemgetter(0), _RUN.finditer((text or "").translate(_LOWER))))
        if len(total) > _HELD:
            yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
            total.clear()
    if total:
        yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, over all texts of ``docs`` (``text``).

    Words are runs of Latin letters, A to Z lower-cased. A null text has none. Other columns are ignored.
    """
    return docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(letters: np.ndarray) -> np.ndarray:
    """Numbers of the trie nodes that ``letters`` pass, the root included."""
    at = np.arange(len(letters), dtype=_U)
    steps = mix((letters.astype(_U) + _U(1)) * _STEP + at)
    return mix(np.concatenate([np.zeros(1, _U), np.cumsum(steps, dtype=_U)]) + np.arange(len(letters) + 1, dtype=_U))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word`` and ``n`` under each pair of nodes; ``skipped`` letter, and whether the skip is the first of equal letters."""
    for b in pieces(batches, "word", 1 << 16):
        columns = []
        for k, word in enumerate(b.column("word").to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            begin, end = _nodes(letters), _nodes(letters[::-1])[::-1]
            first = np.append(True, letters[1:] != letters[:-1])
            whole = len(letters) + 1
            columns.append((np.append(begin[:-1], begin), np.append(end[1:], end), np.append(np.full(whole - 1, True), np.full(whole, False)), np.append(first, np.zeros(whole, bool)), np.full(2 * whole - 1, k)))
        begin, end, skipped, first, row = (np.concatenate(c) for c in zip(*columns))
        rows = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(begin.view(np.int64)), pa.array(end.view(np.int64)), pa.array(skipped), pa.array(first), b.column("word").take(rows), b.column("n").take(rows)],
            ["begin", "end", "skipped", "first", "word", "n"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each word and each word that is one edit away, from ``words`` (``word``, ``n``), which must differ."""
    entries = words.select("word", "n").mapInArrow(_entries, "begin long, end long, skipped boolean, first boolean, word string, n long")
    entry = F.struct("word", "n", "skipped", "first")
    met = entries.groupBy("begin", "end").agg(F.collect_list(entry).alias("met")).where("size(met) > 1")
    pairs = met.select(F.explode("met").alias("a"), "met").select("a", F.explode("met").alias("b"))
    replaced = "a.skipped and b.skipped and a.word != b.word and length(a.word) = length(b.word)"
    longer = "a.skipped and a.first and not b.skipped and length(a.word) = length(b.word) + 1"
    shorter = "b.skipped and b.first and not a.skipped and length(b.word) = length(a.word) + 1"
    near = pairs.where(f"({replaced}) or ({longer}) or ({shorter})").where("levenshtein(a.word, b.word, 1) = 1")
    return near.select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its forms lead to, from ``forms`` (``word``, ``form``) without cycles.

    Each round doubles the number of steps taken, so rounds grow with the logarithm of the longest chain.
    """
    steps = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def spelling_variants(counts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The usual form of each word of ``counts`` (``word``, ``n``) with enough letters and occurrences.

    ``form`` is the most frequent word one edit away, the first in code-point order among equals,
    if it occurs at least twice as often; ``form_n`` is its count. ``root`` is where following
    forms ends, the word itself if it has none. ``n_near`` counts the words one edit away. An
    empty table gives an empty one.
    """
    words = staged(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.coalesce(-F.col("best.less") >= TIMES_MORE_FREQUENT * F.col("n"), F.lit(False))
    known = words.join(near, "word", "left").select(
        "word", "n", F.when(usual, F.col("best.near")).alias("form"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    known = staged(known, "variants")
    roots = follow(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
