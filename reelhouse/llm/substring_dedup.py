"""Remove passages that an earlier document holds already.

A passage is a window of 13 words or more. Comparing every window of a corpus would
mean a row for each word, so likely ones are found by recompression first. Every word
gets a name, its hash. In each round half of the names, chosen by hash, are left and the
others right, and every left name followed by a right one is replaced by the pair's name.
Equal names side by side never form a pair, so runs are treated alike wherever they begin.
Names depend on the words alone: two equal passages have the same names inside, except at
their edges. How many are left after a round is known, which sets the number of rounds.

The smallest of every few neighbouring triples of names is a landmark. Equal windows share
one, and only windows around landmarks of several documents are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.exchange import Frequency, HeldEarlier, Postings, answers, cut_keys
from reelhouse.session import staged
from reelhouse.llm.words import Words, mix, pieces, sequence_hash

WINDOW = 13
TRIPLE = 3
_U = np.uint64


def rounds_for(window: int) -> tuple[int, int]:
    """Rounds after which equal windows still share at least five names in a row, and that number."""
    rounds, names = 0, window
    while (names - 1) // 2 >= TRIPLE + 2:
        rounds, names = rounds + 1, (names - 1) // 2
    return rounds, names


def recompress(words: Words, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the texts after some rounds, with their first word and the word after their last."""
    names, begin = words.hashes, np.arange(len(words.hashes))
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    for r in range(rounds):
        left = mix(names + _U(r + 1)) >> _U(63) == 0
        pair = np.zeros(len(names), bool)
        pair[:-1] = left[:-1] & ~left[1:] & (text[:-1] == text[1:])
        named = names.copy()
        at = np.flatnonzero(pair)
        named[at] = sequence_hash([names[at], names[at + 1]])
        keep = np.ones(len(names), bool)
        keep[at + 1] = False
        names, begin, text = named[keep], begin[keep], text[keep]
    return names, begin, np.append(begin[1:], len(words.hashes)) if len(begin) else begin


def landmarks(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of each landmark."""
    rounds, shared = rounds_for(window)
    names, begin, end = recompress(words, rounds)
    n = len(names) - TRIPLE + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.searchsorted(words.first, begin, "right")
    hashes = sequence_hash([names[k : n + k] for k in range(TRIPLE)])
    among = shared - TRIPLE + 1
    chosen = np.zeros(n, bool)
    m = n - among + 1
    if m > 0:
        smallest = hashes[:m].copy()
        for k in range(1, among):
            np.minimum(smallest, hashes[k : m + k], out=smallest)
        whole = text[:m] == text[among + TRIPLE - 2 : m + among + TRIPLE - 2]
        for k in range(among):
            chosen[k : m + k] |= whole & (hashes[k : m + k] == smallest)
    at = np.flatnonzero(chosen)
    return hashes[at], begin[at], end[at + TRIPLE - 1]


def _text_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, at, "right") - 1


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without words of windows that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined
    by one space, and with ``with_text`` these words as ``kept``. Windows are judged on the
    input. A null text has no words. Ids should be unique; a row without one keeps its words
    and removes none elsewhere. Other columns are ignored.
    """

    def marks(batch: pa.RecordBatch) -> Iterator[Postings]:
        for b in pieces([batch], "text"):
            words = Words(b.column("text"))
            hashes, begin, _ = landmarks(words, window)
            text = _text_of(words, begin)
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            new &= np.asarray(b.column("doc_id").is_valid())[text]
            yield hashes[new], np.asarray(b.column("doc_id").fill_null(0))[text[new]], np.zeros(int(new.sum()), np.int32)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Which windows need a comparison; only texts that have some go on."""
        for b in pieces(batches, "text"):
            words = Words(b.column("text"))
            hashes, begin, end = landmarks(words, window)
            hashes, text = cut_keys(hashes, several), _text_of(words, begin)
            starts = []
            bounds = np.searchsorted(text, np.arange(b.num_rows + 1))
            for i, shared in enumerate(b.column("keys")):
                near = np.zeros(0, np.int64)
                if shared.is_valid:
                    own = slice(bounds[i], bounds[i + 1])
                    hit = np.isin(hashes[own], np.frombuffer(shared.as_buffer(), _U))
                    lo = np.maximum(end[own][hit] - window, words.first[i])
                    hi = np.minimum(begin[own][hit], words.first[i + 1] - window)
                    near = np.unique(np.concatenate([near, *(np.arange(x, y + 1) for x, y in zip(lo, hi))])) - words.first[i]
                starts.append(near.astype("<i4").tobytes())
            yield _result(b, words, [np.zeros(0, np.int64)] * b.num_rows, with_text, starts)

    def compared(batch: pa.RecordBatch) -> Iterator[Postings]:
        for b in pieces([batch], "text"):
            words = Words(b.column("text"))
            starts = [np.frombuffer(x, "<i4") for x in b.column("starts").to_pylist()]
            at = np.concatenate([s + f for s, f in zip(starts, words.first)])
            ids = np.repeat(np.asarray(b.column("doc_id")), [len(s) for s in starts])
            yield sequence_hash([words.hashes[at + k] for k in range(window)]), ids, np.concatenate(starts)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            words = Words(b.column("text"))
            yield _result(b, words, [np.frombuffer(x or b"", "<i4").astype(np.int64) for x in b.column("notes").to_pylist()], with_text)

    def _result(b: pa.RecordBatch, words: Words, repeated: list[np.ndarray], with_text: bool, starts: list[bytes] | None = None) -> pa.RecordBatch:
        data, rows = words.data.tobytes(), []
        for i, at in enumerate(repeated):
            lo, hi = words.first[i], words.first[i + 1]
            steps = np.zeros(hi - lo + 1, np.int64)
            np.add.at(steps, at, 1)
            np.add.at(steps, at + window, -1) if len(at) else None
            keep = lo + np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            kept = b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist())])
            rows.append((int(hi - lo), int(hi - lo - len(keep)), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]
        if starts is not None:
            again = b.column("text").take(pa.array([i if s else None for i, s in enumerate(starts)], pa.int64()))
            columns += [again, pa.array(starts, pa.binary())]
            names += ["text", "starts"]
        return pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], names)

    several = Frequency(2)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    shared = answers(docs, marks, several).select(F.col("id").alias("doc_id"), "keys")
    first = staged(docs.join(shared, "doc_id", "left").mapInArrow(likely, result + ", text string, starts binary"), "likely-repeats")
    open_ = first.where("text is not null")
    found = answers(open_.select("doc_id", "text", "starts"), compared, HeldEarlier()).select(F.col("id").alias("doc_id"), "notes")
    changed = open_.select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(removed, result)
    out = first.where("text is null").select(changed.columns).unionByName(changed)
    return out if with_text else out.drop("kept")
