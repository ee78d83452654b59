"""Spelling variants of small made-up vocabularies, compared with all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelhouse.llm.spelling import spelling_variants, word_counts


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted([a, b], key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plainly(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in words.items():
        close = [x for x in words if near(w, x)]
        best = min(close, key=lambda x: (-words[x], x), default=None)
        out[w] = (best if close and words[best] >= 2 * n else None, n, len(close))
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (form, root(w), n, k, words[form] if form else None) for w, (form, n, k) in out.items()}


def found(counts):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(counts).collect()}


def test_equals_all_pairs(spark):
    # Made-up words over few letters, so that many are one edit apart, with doubled letters and long chains.
    r = random.Random(7)
    words = {"".join(r.choice("aabÿ") for _ in range(r.randint(3, 9))): r.choice([1, 2, 3, 4, 8, 16, 40, 40]) for _ in range(400)}
    words |= {"letter" * 400: 5, "letter" * 400 + "s": 11, "chain" + "s" * 7: 3, **{"chain" + "s" * k: 3 * 2 ** (7 - k) for k in range(7)}}
    assert found(spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)) == plainly(words)


def test_word_counts(spark):
    r = random.Random(8)
    texts = [" ".join(r.choice(["Große", "HÔTEL", "naïve", "x1y2", "ab", "Ünder_score", "áb×c"]) for _ in range(40)) for _ in range(50)]
    rows = [(t, "other") for t in [*texts, texts[0], None, "", "long " * 50_000]]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t, _ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in word_counts(spark.createDataFrame(rows, "text string, word string")).collect()} == want


def test_empty_table(spark):
    assert found(word_counts(spark.createDataFrame([], "text string"))) == {}
