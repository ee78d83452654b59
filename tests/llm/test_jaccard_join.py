"""Near duplicates around words that very many documents share, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelhouse.llm import jaccard_join


def _words(r, n):
    return [f"w{r.randrange(10**9)}" for _ in range(n)]


def _groups(rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_passages_of_different_shares_match_all_pairs(spark, monkeypatch):
    """Texts of every length around few passages: many meet, some link, in blocks of three rows."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    r = random.Random(11)
    passages = [_words(r, 40) for _ in range(3)]
    rows = []
    for i in range(90):
        passage = passages[i % 3]
        cut = r.randint(0, 6)
        rows.append((i, _words(r, r.randint(0, 9)) + passage[cut:] + _words(r, r.randint(0, 4))))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {x.doc_id: x.component_id for x in jaccard_join.near_duplicates(docs).collect()}
    assert got == _groups(rows)


def test_copies_of_a_row_do_not_grow_with_its_own_group(spark, monkeypatch):
    """At one shingle: 500 connected rows and 2 others, which alone have to meet the rest."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    rare = spark.range(502).select("id", F.lit(1).alias("key"), F.lit(True).alias("leading"))
    parts = spark.range(500).select("id", F.lit(0).cast("long").alias("component"))
    assert jaccard_join._meetings(rare, parts).count() < 3 * 502


def test_passage_that_leads_no_document_makes_no_pairs(spark):
    """A passage is 85% of each text: too little for a link, so no shingle of it is compared."""
    n = 200
    prefix = [(i, n, list(range(8)), 0) for i in range(50)]
    sets = spark.createDataFrame(prefix, "id long, n long, rare array<long>, leading int")
    assert jaccard_join._at_shingles(sets).count() == 0


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
