"""The prefix-filtered similarity join finds exactly the pairs brute force finds."""

from fractions import Fraction
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.operators import setsim
from reelhouse.operators.setsim import most_similar_pairs, self_similar_pairs, similar_pairs

ALPHABET = "ab c"


def grams(s: str) -> list[str]:
    if len(s) >= 3:
        return sorted({s[i : i + 3] for i in range(len(s) - 2)})
    return [s] if s else []


def brute(left, right, t):
    out = {}
    for i, a in left:
        for j, b in right:
            ga, gb = set(grams(a)), set(grams(b))
            if not ga or not gb:
                continue
            jac = Fraction(len(ga & gb), len(ga | gb))
            if jac >= t:
                out[(i, j)] = float(jac)
    return out


titles = st.lists(st.text(alphabet=ALPHABET, max_size=9), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(titles, titles)
def test_matches_brute_force(spark, a, b):
    left = list(enumerate(a))
    right = list(enumerate(b))
    ldf = spark.createDataFrame([(i, grams(s)) for i, s in left], "lkey long, grams array<string>")
    rdf = spark.createDataFrame([(i, grams(s)) for i, s in right], "rkey long, grams array<string>")
    for t in (Fraction(1, 2), Fraction(4, 5)):
        got = {(r.lkey, r.rkey): r.jaccard for r in similar_pairs(ldf, rdf, t).collect()}
        assert got == brute(left, right, t)


def test_self_pairs_skip_empty_and_order(spark):
    rows = [(1, grams("dream wolf")), (2, grams("dream wolf")), (3, []), (4, grams("dream wolves"))]
    df = spark.createDataFrame(rows, "catalog_id long, grams array<string>")
    got = {(r.catalog_id_a, r.catalog_id_b) for r in self_similar_pairs(df, "catalog_id", Fraction(4, 5)).collect()}
    assert got == {(1, 2)}


def test_hot_gram_still_exact(spark):
    # One gram shared by every record, as a popular word would be.
    words = ["the " + w for w in ["cat", "dog", "cow", "owl", "bat", "ant", "eel", "elk"]] * 3
    left = list(enumerate(words))
    ldf = spark.createDataFrame([(i, grams(s)) for i, s in left], "lkey long, grams array<string>")
    rdf = ldf.withColumnRenamed("lkey", "rkey")
    got = {(r.lkey, r.rkey) for r in similar_pairs(ldf, rdf, Fraction(1, 2)).collect()}
    assert got == set(brute(left, left, Fraction(1, 2)))


@settings(max_examples=5, deadline=None)
@given(titles, titles, st.integers(1, 3))
def test_best_partners_match_brute_force(spark, a, b, limit):
    ldf = spark.createDataFrame([(i, grams(s)) for i, s in enumerate(a)], "lkey long, grams array<string>")
    rdf = spark.createDataFrame([(i, grams(s)) for i, s in enumerate(b)], "rkey long, grams array<string>")
    want = brute(list(enumerate(a)), list(enumerate(b)), Fraction(1, 2))
    got = {(r.lkey, r.rkey): r.jaccard for r in most_similar_pairs(ldf, rdf, Fraction(1, 2), limit).collect()}

    def best(pairs):
        return {i: sorted((-j, y) for (x, y), j in pairs.items() if x == i)[:limit] for i in range(len(a))}

    assert got.items() <= want.items()
    assert best(got) == best(want)


def test_many_close_partners_hide_the_distant_ones(spark):
    # Twelve titles differ from the query in their last letter, forty share just over half of its grams.
    close = ["the long night train " + c for c in "abcdefghijkl"]
    distant = ["the long night " + c + d + " plain" for c in "mnopqrst" for d in "uvwxy"]
    records = list(enumerate(close + distant))
    query = spark.createDataFrame([(0, grams("the long night train z"))], "lkey long, grams array<string>")
    rdf = spark.createDataFrame([(i, grams(s)) for i, s in records], "rkey long, grams array<string>")
    every = similar_pairs(query, rdf, Fraction(1, 2)).count()
    best = {r.rkey for r in most_similar_pairs(query, rdf, Fraction(1, 2), 10).collect()}
    assert every == 52 and set(range(12)) <= best and len(best) < 52


def test_records_in_many_blocks_meet_all_their_partners(spark, monkeypatch):
    monkeypatch.setattr(setsim, "BLOCK", 5)
    words = ["sea", "ship", "storm", "harbor", "light", "lights"]
    records = list(enumerate(" ".join(w) for w in product(words, repeat=2)))
    ldf = spark.createDataFrame([(i, grams(s)) for i, s in records], "lkey long, grams array<string>")
    rdf = ldf.withColumnRenamed("lkey", "rkey")
    want = brute(records, records, Fraction(1, 2))
    assert {(r.lkey, r.rkey): r.jaccard for r in similar_pairs(ldf, rdf, Fraction(1, 2)).collect()} == want
    best = {(r.lkey, r.rkey) for r in most_similar_pairs(ldf, rdf, Fraction(1, 2), 3, ties=False).collect()}
    assert best == {(i, y) for i, _ in records for _, y in sorted((-j, y) for (x, y), j in want.items() if x == i)[:3]}
    once = {(a, b) for a, b in brute(records, records, Fraction(4, 5)) if a < b}
    assert {tuple(r)[:2] for r in self_similar_pairs(ldf, "lkey", Fraction(4, 5)).collect()} == once


def test_pairs_are_decided_where_they_meet(spark):
    # Titles that only share a common word must not be shuffled as pairs.
    ldf = spark.createDataFrame([(i, grams(f"the {i}")) for i in range(9)], "lkey long, grams array<string>")
    pairs = similar_pairs(ldf, ldf.withColumnRenamed("lkey", "rkey"), Fraction(1, 2))
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan[: plan.index("FlatMapCoGroupsInArrow")] and "Aggregate" not in plan
