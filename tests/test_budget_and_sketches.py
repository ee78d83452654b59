"""Budgeted runs, heavy hitters, distinct counts, medians and the rating model."""

import random
from decimal import Decimal

import numpy as np
from reelhouse.operators import  sketches
from reelhouse.plans.warehouse import new_warehouse


def test_heavy_hitters_on_skew(spark):
    # One movie holds a third of all rows; the rest are spread thin.
    rows = [(1,)] * 3000 + [(2,)] * 120 + [(i,) for i in range(10, 5890)] + [(3,)] * 85
    df = spark.createDataFrame(rows, "movie_id long").repartition(7)
    n = len(rows)
    exact = {}
    for (m,) in rows:
        exact[m] = exact.get(m, 0) + 1
    got = {r.movie_id: r.ratings_est for r in sketches.heavy_hitters(df).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, e in got.items():
        assert exact[m] - 0.001 * n <= e <= exact[m]


def test_distinct_raters_exact_when_small(spark):
    rows = [(1, u) for u in range(50)] * 2 + [(2, u) for u in range(3000)]
    df = spark.createDataFrame(rows, "movie_id long, user_id long")
    got = {r.movie_id: r.raters_est for r in sketches.approx_distinct_raters(df).collect()}
    assert got[1] == 50
    assert abs(got[2] - 3000) <= 300


def test_genre_median_is_a_middle_value(spark):
    ratings = [(1, Decimal(x)) for x in ["1.0", "2.0", "3.0", "4.0"]] + [(2, Decimal("5.0"))]
    r = spark.createDataFrame(ratings, "movie_id long, rating decimal(3,1)")
    mg = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "movie_id long, genre_id int")
    g = spark.createDataFrame([(1, "A"), (2, "B")], "genre_id int, genre_name string")
    got = {x.genre_name: (x.median_est, x.ratings) for x in sketches.genre_medians(r, mg, g).collect()}
    assert got == {"A": (Decimal("3.0"), 5), "B": (Decimal("5.0"), 1)}
