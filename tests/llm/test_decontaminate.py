"""Benchmark items in made-up documents, compared with trying every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelhouse.llm.decontaminate import find_items


def shingles(text):
    words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plainly(docs, items, lined_up):
    """The best window of each document for each item; only those that a shared shingle lines up with the item, or all of its size."""
    found = {}
    for i, text in docs:
        every = shingles(text)
        for k, item in {(k, t) for k, t in items if k is not None}:
            want = shingles(item)
            starts = {max(at - k, 0) for k, s in enumerate(want) for at, t in enumerate(every) if s == t} if lined_up else range(max(1, len(every) - len(want) + 1) if want and every else 0)
            for start in starts if i is not None else ():
                window = every[start : start + len(want)]
                both = sum((Counter(window) & Counter(want)).values())
                similarity = both / (len(window) + len(want) - both)
                if similarity >= 0.8:
                    found[i, k] = max(found.get((i, k), (0, 0, 0)), (similarity, -start, len(window) + 4))
    return {(i, k, -start, n, round(s, 9)) for (i, k), (s, start, n) in found.items()}


def test_equals_every_window(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    items = [(k, text(r.randint(3, 60))) for k in range(30)] + [(40, None), (None, text(20)), (41, "Same " * 30), (3, None)]
    items.append(items[0])
    docs = []
    for i in range(150):
        item = (r.choice(items)[1] or "").split()
        for _ in range(r.randint(0, 2)):
            if item:
                item[r.randrange(len(item))] = "other"
        item = item[: len(item) - r.choice([0, 0, 0, 2, 9])]  # some are cut off at the end of the text
        docs.append((i, f"{text(r.randint(0, 30))} {' '.join(item).upper()} {text(r.choice([0, 0, 20]))}"))
    docs += [(200, None), (201, ""), (None, items[5][1]), (202, "same " * 600)]
    got = find_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int"), spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(x.doc_id, x.item_id, x.start, x.n_words, round(x.similarity, 9)) for x in got}
    assert found == plainly(docs, items, True) and len(found) == len(got) > 30
    assert {x[:2] for x in found} >= {x[:2] for x in plainly(docs, items, False)}


def test_item_cut_off_at_the_end_of_a_text(spark):
    item = " ".join(f"w{i}" for i in range(40))
    text = "a b c " + " ".join(item.split()[:36])
    got = find_items(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(x.start, x.n_words) for x in got] == [(3, 36)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(docs, items).count() == 0
    assert find_items(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).count() == 0
