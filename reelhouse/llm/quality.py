"""Text quality: a linear classifier on naive Bayes features.

A text's features are its distinct byte trigrams. Each counts by its log-count ratio
(how much likelier it is in good texts than in bad ones), and a linear support vector
machine is fitted on these values by dual coordinate descent. A logistic curve fitted
on texts that the machine hasn't seen turns its margin into a probability.

The fit uses at most ``most_labelled`` labelled texts, taken in the order of a hash of
their id, so it needs the same time and memory for any corpus. Scoring reads every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import pieces

FEATURES = 1 << 18
MOST_LABELLED = 10_000
ACCEPT = 0.3


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Numbers of the distinct byte trigrams of each text."""
    for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist():
        b = np.frombuffer(text, np.uint8).astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(14)
        seen = np.zeros(FEATURES, bool) if len(code) > FEATURES else None
        if seen is not None:
            seen[code] = True
            yield np.flatnonzero(seen)
        else:
            yield np.unique(code)


@dataclass
class Model:
    weights: np.ndarray
    norms: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, x: np.ndarray) -> float:
        return float(self.weights[x].sum() / np.sqrt(self.norms[x].sum() + 1e-9)) + self.bias

    def score(self, x: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(x) + self.shift, -30, 30))))


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 8) -> Model:
    """Fit on four fifths of the texts and calibrate on the rest. One class alone gives a constant score."""
    share = float((labels.sum() + 1) / (len(labels) + 2))
    constant = Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(labels)) % 5 == 4
    if min(((labels == k) & ~held).sum() for k in (0, 1)) == 0:
        return constant
    counts = np.ones((2, FEATURES))
    for i in np.flatnonzero(~held):
        counts[int(labels[i]), texts[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(labels))
    norm = [float(np.sqrt((ratio[x] ** 2).sum() + 1e-9)) for x in texts]
    random = np.random.default_rng(7)
    size = np.array([(labels[~held] == k).sum() for k in (0, 1)])
    most = cost * (~held).sum() / (2 * size)
    for _ in range(rounds):
        for i in random.permutation(np.flatnonzero(~held)):
            x, y = texts[i], 1.0 if labels[i] else -1.0
            values = ratio[x] / norm[i]
            gradient = y * (weights[x] @ values + bias) - 1  # each text has length 1, and the bias counts as one more feature of 1
            new = min(max(dual[i] - gradient / 2, 0.0), most[int(labels[i])])
            if new != dual[i]:
                weights[x] += (new - dual[i]) * y * values
                bias += (new - dual[i]) * y
                dual[i] = new
    model = Model(weights * ratio, ratio**2, bias, 1.0, 0.0)
    rows = np.flatnonzero(held)
    margins, truth = np.array([model.margin(texts[i]) for i in rows]), labels[rows].astype(float)
    if len(rows) and 0 < truth.sum() < len(rows):
        target = np.where(truth > 0, (truth.sum() + 1) / (truth.sum() + 2), 1 / (len(rows) - truth.sum() + 2))
        slope, shift = 1.0, 0.0
        for _ in range(50):  # Newton steps of a logistic regression with one input
            p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
            w, g = p * (1 - p) + 1e-9, p - target
            a, b, c = (w * margins**2).sum() + 1e-3, (w * margins).sum(), w.sum() + 1e-3
            u, v = (g * margins).sum(), g.sum()
            slope, shift = slope - (c * u - b * v) / (a * c - b * b), shift - (a * v - b * u) / (a * c - b * b)
        model.slope, model.shift = float(np.clip(slope, 0.1, 100)), float(shift)
    return model


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Model:
    """Fit on ``docs`` (``doc_id``, ``text``) that have a ``quality`` of 0 or 1 in ``labels``."""
    sample = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("id"), "quality").orderBy(F.xxhash64("id"), "quality").limit(most_labelled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            packed = [x.astype("<i4").tobytes() for x in features(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("quality"), pa.array(packed, pa.binary())], ["doc_id", "quality", "x"])

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        m = fit([np.frombuffer(x, "<i4") for x in table.column("x").to_pylist()], np.asarray(table.column("quality")))
        return pa.table({"weights": [m.weights.tobytes()], "norms": [m.norms.tobytes()], "bias": [m.bias], "slope": [m.slope], "shift": [m.shift]})

    labelled = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("id")).select("doc_id", F.col("quality").cast("int"), "text")
    rows = labelled.mapInArrow(read, "doc_id long, quality int, x binary")
    row = rows.groupBy().applyInArrow(fitted, "weights binary, norms binary, bias double, slope double, shift double").first()
    if row is None:
        return fit([], np.zeros(0))
    return Model(np.frombuffer(row.weights), np.frombuffer(row.norms), row.bias, row.slope, row.shift)


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.

    Learns from ``labels`` (``doc_id``, ``quality``); rows with a null are left out of
    the fit. Only the text decides a score; a null text counts as empty. Without labels,
    or with one class alone, every score is the same. Other columns pass through.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.select("doc_id", "text"), labels, most_labelled))
    columns = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            yield b.append_column("score", pa.array([model.value.score(x) for x in features(b.column("text"))], pa.float64()))

    schema = docs.select(*[F.col(f"`{c}`") for c in columns]).schema
    return docs.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(scored, schema.add("score", "double"))
