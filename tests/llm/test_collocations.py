"""Collocations of small made-up texts, compared with counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm.collocations import Summary, collocations


def plainly(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"partition_mass": 500, "filter_bits": 64}])
def test_equals_counting_everything(spark, limits):
    r = random.Random(9)
    words = ["New", "york", "city", "the", "of", "é", "a", "日本", "x-ray", "\x00", "New York City", "ice  cream", "hot\tdog"]
    text = lambda: "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", ", ", "\n"]) for _ in range(r.randint(0, 60)))
    rows = [(r.choice(["en", "en", "de", None, "und"]), text(), "extra") for _ in range(300)]
    rows += [("en", None, ""), ("fr", "", ""), ("en", "the " * 20_000, ""), *rows[:20]]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(4)
    got = sorted(tuple(x) for x in collocations(docs, best=40, **limits).collect())
    assert got == plainly(rows, 10, 40) and len(got) > 100


def test_summary_keeps_frequent_keys_within_its_capacity():
    r = np.random.default_rng(1)
    keys = np.concatenate([r.integers(1000, 10**9, 60_000), np.repeat(np.arange(50), 10)]).astype(np.uint64)
    r.shuffle(keys)
    summary = Summary(len(keys) // 10 + 1, 10)
    for part in np.array_split(keys, 40):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    assert set(range(50)) <= set(summary.frequent().tolist())


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
