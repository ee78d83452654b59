"""Hot keys, crashed writes and odd replies."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse.operators import cleaning
from reelhouse.operators.integrity import key_violations
from reelhouse.sources.warehouse import Warehouse


def test_ratings_are_spread_by_their_whole_key(spark):
    ratings = spark.createDataFrame(
        [], "user_id long, movie_id long, rating double, ts long, src_file string, src_line long, landed_at timestamp"
    )
    movies = spark.createDataFrame([], "movie_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = cleaning.clean_ratings(ratings, movies)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any(all(c in line for c in ("user_id", "movie_id", "rating_ts")) for line in exchanges)


def test_rewrite_after_a_crash(spark, scratch):
    wh = Warehouse(spark, scratch, {"t": "a int"})
    wh.replace("t", spark.createDataFrame([(1,)], "a int"))
    os.makedirs(f"{scratch}/t/v=000002/_temporary")  # a rewrite that never finished
    assert [r.a for r in wh.read("t").collect()] == [1]
    wh.replace("t", spark.createDataFrame([(2,)], "a int"))
    assert [r.a for r in wh.read("t").collect()] == [2]


def test_row_without_two_parents_is_one_violation(spark):
    tables = {
        "user_t": spark.createDataFrame([(1, "u")], "user_id long, username string"),
        "movie": spark.createDataFrame([(1, "m")], "movie_id long, title string"),
        "genre": spark.createDataFrame([(1, "g")], "genre_id int, genre_name string"),
        "movie_genre": spark.createDataFrame([(8, 9), (1, 1)], "movie_id long, genre_id int"),
        "rating": spark.createDataFrame([(5, 7, 7, "2020-01-01")], "rating_id long, user_id long, movie_id long, rating_ts string"),
    }
    got = sorted(tuple(r) for r in key_violations(tables).where(F.col("rule") == "orphan").collect())
    assert got == [("movie_genre", "orphan", "8|9", 1), ("rating", "orphan", "5", 1)]
