"""Phrases whose words stand together more often than their single frequencies explain.

A corpus holds far more different phrases than memory does, and nearly all are rare. So the
first pass only finds which may be frequent. Phrases are dealt by hash over partitions, each
task sends the counts of what it read as one summary a partition, and a partition merges them
into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS 2012): when it holds
more counters than its capacity, all are lowered by one and empty ones go. The capacity
exceeds a partition's share of all phrases divided by the threshold, so counters are lowered
fewer times than the threshold, and every frequent phrase survives. A second pass counts the
survivors exactly, by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import Words, mix, pieces
from reelhouse.session import staged

LEAST_COUNT = 10
MOST_WORDS = 3
INSIDE_PERCENT = 50
BEST = 2000
NO_LANG = "und"

#: Phrases that one partition may have to merge; at a threshold of 10 it holds a tenth as many counters.
PARTITION_MASS = 200_000_000
#: Bits of the table that tells the second pass which phrases may have survived. A full table only costs time.
FILTER_BITS = 1 << 26

_TEXT_BYTES = 8 << 20
_U = np.uint64
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[9] = 32
_BYTES[[10, 11, 12, 13, *b".,;:!?"]] = 10


class Phrases:
    """All phrases of up to ``MOST_WORDS`` words within the pieces of the texts of one language."""

    def __init__(self, texts: pa.Array, lang: str):
        column = texts.cast(pa.large_binary()).fill_null(b"")
        if column.offset:
            column = pa.concat_arrays([column])
        _, offsets, data = column.buffers()
        data = _BYTES[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
        self.words = words = Words(pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, pa.py_buffer(data)]))
        piece = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
        seed = _U(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
        keys, begins = [mix(words.hashes ^ seed)], [np.arange(len(words.hashes))]
        for size in range(2, MOST_WORDS + 1):
            hashes, begin = words.windows(size)
            whole = piece[begin] == piece[begin + size - 1]
            keys.append(mix(hashes[whole] ^ seed))
            begins.append(begin[whole])
        self.keys, self.begin = np.concatenate(keys), np.concatenate(begins)
        self.size = np.repeat(np.arange(1, MOST_WORDS + 1), [len(k) for k in keys])

    def text(self, at: np.ndarray) -> list[bytes]:
        """The phrases at some places, their words joined by one space."""
        data = self.words.data.tobytes()
        starts, ends = self.words.starts[self.begin[at]], self.words.ends[self.begin[at] + self.size[at] - 1]
        found = [data[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
        return [b" ".join(x.split()) if b"  " in x else x for x in found]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    for b in pieces(batches, "text", _TEXT_BYTES):
        langs = b.column("lang").fill_null(NO_LANG)
        for lang in pc.unique(langs).to_pylist():
            yield lang, Phrases(b.column("text").filter(pc.equal(langs, lang)), lang)


class Summary:
    """A Misra-Gries summary: a key's counter falls short of its count by ``lowered`` at most."""

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.lowered = capacity, least, 0
        self.keys, self.counts = np.zeros(0, _U), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys = keys[order]
        begin = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.counts = keys[begin], np.add.reduceat(counts[order], begin) if len(begin) else counts
        # Never lowered as often as the threshold: a partition that got more than its share holds more counters.
        while len(self.keys) > self.capacity and self.lowered < self.least - 1:
            self.lowered += 1
            self.counts -= 1
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]

    def frequent(self) -> np.ndarray:
        """Every key that occurred ``least`` times, and perhaps some that didn't."""
        return self.keys[self.counts + self.lowered >= self.least]


def frequent_keys(docs: DataFrame, least: int, partition_mass: int = PARTITION_MASS) -> DataFrame:
    """``key`` of each phrase of ``docs`` (``lang``, ``text``) that may occur ``least`` times."""
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    mass = MOST_WORDS * (size // 2 + 1)  # a word and its separator take two bytes or more
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-mass // partition_mass))
    capacity = mass // partitions // least + 1
    parts = 8 * partitions  # so that partitions get about equal shares

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _by_language(batches):
            keys, counts = np.unique(phrases.keys, return_counts=True)
            part = ((keys >> _U(32)) % _U(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            targets, begin = np.unique(part[order], return_index=True)
            cuts = np.append(begin, len(order)).tolist()
            columns = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (keys[order], counts[order].astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(targets, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["part", "keys", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(capacity, least)
        held, n = [], 0
        for b in batches:
            for keys, counts in zip(b.column("keys"), b.column("counts")):
                held.append((np.frombuffer(keys.as_buffer(), _U), np.frombuffer(counts.as_buffer(), np.int32)))
                n += len(held[-1][0])
                if n > max(1 << 20, len(summary.keys)):
                    summary.merge(*(np.concatenate(x) for x in zip(*held)))
                    held, n = [], 0
        if held:
            summary.merge(*(np.concatenate(x) for x in zip(*held)))
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], ["key"])

    sent = docs.mapInArrow(summaries, "part int, keys binary, counts binary")
    return sent.repartition(partitions, "part").mapInArrow(merged, "key long")


def _table_of(keys: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits in which those of all ``keys`` are set; its size doesn't depend on their number."""
    place = F.pmod("key", F.lit(bits)) + 1
    chunks = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("set"))
    table = np.zeros(-(-bits // 32768) * 4096, np.uint8)
    for chunk, found in chunks.toLocalIterator():
        table[(chunk - 1) * 4096 : chunk * 4096] = np.frombuffer(found, np.uint8)
    return table


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, partition_mass: int = PARTITION_MASS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Exact ``n`` of each ``phrase`` of ``size`` words in each ``lang``, if it is ``least`` or more.

    A row without a phrase and with size 0 counts all words of the language.
    """
    keys = staged(frequent_keys(docs, least, partition_mass), "frequent-phrases")
    table = docs.sparkSession.sparkContext.broadcast(_table_of(keys, filter_bits))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases in _by_language(batches):
            place = phrases.keys % _U(filter_bits)
            held = np.flatnonzero(table.value[place >> _U(3)] >> (place & _U(7)).astype(np.uint8) & 1)
            _, first, counts = np.unique(phrases.keys[held], return_index=True, return_counts=True)
            at = held[first]
            text = pa.array([None, *phrases.text(at)], pa.binary()).cast(pa.string())
            size, n = np.append(0, phrases.size[at]), np.append(len(phrases.words.hashes), counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(text), pa.string()), text, pa.array(size, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])

    found = docs.mapInArrow(counted, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, inside_percent: int = INSIDE_PERCENT, best: int = BEST, **limits: int) -> DataFrame:
    """The ``best`` phrases of two or three words in each language of ``docs`` (``lang``, ``text``).

    A phrase of ``a`` occurrences is cut in two; with ``l`` and ``r`` occurrences of the parts
    its score is ``1000000 a a / (l r)``, rounded down, and the lowest-scoring cut counts.
    Phrases that mostly stand inside one longer phrase (``inside_percent``) are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Phrases don't reach over punctuation or line ends. Null texts are
    empty, a null language is "und"; other columns are ignored.
    """
    counts = staged(phrase_counts(docs.select("lang", "text"), least, **limits), "phrase-counts")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.selectExpr("*", "substring_index(phrase, ' ', k) as left", "substring_index(phrase, ' ', k - size) as right")
    part = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = lambda c: f"cast({c} as decimal(15,0))"
    scored = scored.withColumn("score", F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})"))
    lowest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    around = phrases.where("size = 3").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(around, ["lang", "phrase"], "left").where(f"longer is null or size = 3 or 100 * longer < {inside_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
