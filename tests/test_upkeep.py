"""Merged films, released ratings, rematched movies, bulk files and the fair ranking, on made-up rows."""

from __future__ import annotations

import csv
import glob
import random

import numpy as np
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from fixture import CATALOG, MOVIES, write_landed
from reelhouse.operators import ranking
from reelhouse.plans import upkeep, warehouse
from reelhouse.plans.context import Run


def stored(wh):
    return {t: (wh._versions(t), rows_of_spark(wh.read(t))) for t in wh.schemas}


def test_merged_films_keep_all_ratings_once(spark, scratch):
    movies = [*MOVIES, (8, "HARBOR: paper (1995)", "Drama|War"), (9, "...", "War"), (10, "-- (1995)", None), (11, "' (1995)", None)]
    ratings = [(1, 6, 2.0, 50), (1, 1, 4.0, 50), (1, 8, 5.0, 50), (1, 8, 5.0, 60), (2, 10, 1.0, 50), (2, 11, 1.0, 50)]
    run, wh = Run(spark, write_landed(spark, scratch, movies=movies, ratings=ratings)), warehouse.new_warehouse(spark, "test-merge")
    warehouse.load_all(wh, run, run.no_attributes)
    upkeep.merge_films(wh)
    got = {r.movie_id: tuple(r)[2:] for r in upkeep.merged_movie_report(wh).collect()}
    assert [float(x) for x in got[1]] == [2, 2, 3.5, 4] and 6 not in got and 8 not in got
    assert got[9] == (0, 0, None, 1) and got[10][:2] == got[11][:2] == (0, 1)
    assert_same(upkeep.merged_movie_report(wh), duck(scratch), upkeep.MERGE_DUPLICATE_MOVIES_SQL)

    after = stored(wh)
    upkeep.merge_films(wh)
    assert stored(wh) == after
    # A smaller id of the same film lands later: ids merged before follow it.
    wh.append("movie", spark.createDataFrame([(0, "Paper Harbor (1995)", 1995)], "movie_id long, title string, release_year int").selectExpr("*", "null director", "null plot", "null box_office", "null decade"))
    upkeep.merge_films(wh)
    assert sorted(tuple(r) for r in wh.read("merged_movie").collect()) == [(1, 0), (6, 0), (8, 0)]


def test_ratings_wait_for_their_movie(spark, scratch):
    ratings = [(1, 2, 4.0, 50), (1, 1, 4.0, 50), (7, 2, 1.0, 60), (1, 2, 2.0, 50), (None, 2, 2.0, 50), (1, 2, 9.0, 70), (1, 99, 3.0, 80)]
    root = write_landed(spark, scratch, ratings=ratings)
    run, early, wh = Run(spark, root), Run(spark, root), warehouse.new_warehouse(spark, "test-release")
    early.kept_movies = run.kept_movies.where("movie_id % 2 = 1")
    upkeep.load_and_hold(wh, early)
    assert [r.movie_id for r in wh.read("rating").collect()] == [1] and wh.count("user_t") == 1
    warehouse.append_movies(wh, run, run.no_attributes)
    upkeep.release_ratings(wh)
    assert_same(upkeep.stored_ratings(wh), duck(root), upkeep.RELEASE_QUARANTINED_RATINGS_SQL)
    assert sorted(r.user_id for r in wh.read("user_t").collect()) == [1, 7]
    assert sorted(r.reason for r in wh.read("quarantine_rating").collect()) == ["missing_user", "rating_out_of_range", "unknown_movie"]
    assert [r.movie_id for r in wh.read("held_rating").collect()] == [99]
    after = stored(wh)
    upkeep.release_ratings(wh)
    assert stored(wh) == after


def test_new_catalog_records_leave_accepted_matches_alone(spark, scratch):
    run, wh = Run(spark, write_landed(spark, scratch)), warehouse.new_warehouse(spark, "test-rematch")
    early = Run(spark, run.root)
    early.catalog = run.catalog.where("catalog_id in (1, 3, 6)")
    warehouse.run_day(wh, early)
    before = {r.movie_id: r for r in wh.read("match_state").collect()}
    assert [before[i].outcome for i in (1, 3, 5)] == ["exact", "exact", "review_search"]

    better = spark.createDataFrame([(0, "Paper Harbor", "1995", "Other", "Other", "Other")], early.catalog.schema)
    catalog = run.catalog.unionByName(better)
    upkeep.rematch(wh, run.movie_keys, catalog)
    after = {r.movie_id: r for r in wh.read("match_state").collect()}
    whole = {r.movie_id: r for r in run.outcomes.collect()}
    assert after[1] == before[1] and after[3] == before[3]
    assert all(tuple(after[i])[:4] == tuple(whole[i]) for i in (2, 4, 5, 7))
    movie = {r.movie_id: r.director for r in wh.read("movie").collect()}
    assert movie[1] == "Ada Reyes" and all((movie[i] is not None) == (after[i].outcome in ("exact", "title")) for i in movie)
    in_doubt = {i: r.catalog_id for i, r in after.items() if r.outcome.startswith("review")}
    titles = {c[0]: c[1] for c in CATALOG}
    assert {r.movie_id: r.suggested_match for r in wh.read("review").collect()} == {i: titles[c] for i, c in in_doubt.items()}

    decisions = spark.createDataFrame([(i, False) for i in in_doubt], "movie_id long, accepted boolean")
    warehouse.apply_decisions(wh, decisions, catalog)
    done = stored(wh)
    upkeep.rematch(wh, run.movie_keys, catalog)
    assert stored(wh) == done  # rejected suggestions stay rejected


def test_fair_ranking_solves_the_equations(spark):
    draw = random.Random(3)
    rows = [(u, m, draw.randint(1, 10) / 2) for u in range(40) for m in range(25) if draw.random() < 0.4 or m == 3]
    rows += [(u, m, x) for u, m, x in rows if m % 5 == 0]  # some rated twice
    rows += [(900, 900, 5.0), (901, 901, 5.0)]
    got = ranking.fair_ranking(spark.createDataFrame(rows, "user_id long, movie_id long, rating double").withColumn("rating", F.col("rating").cast("decimal(3,1)"))).collect()

    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    a = np.zeros((len(rows), len(users) + len(movies)))
    for k, (u, m, _) in enumerate(rows):
        a[k, users.index(u)] = a[k, len(users) + movies.index(m)] = 1
    r = np.array([x for _, _, x in rows])
    best = np.linalg.solve(a.T @ a + 10 * np.eye(a.shape[1]), a.T @ (r - r.mean()))[len(users) :] + r.mean()
    assert all(abs(g.quality - best[movies.index(g.movie_id)]) < 1e-5 for g in got)
    assert sorted(g.ratings for g in got) == sorted(sum(m == x for _, m, _ in rows) for x in movies)
    assert [g.movie_id for g in sorted(got, key=lambda g: g.rank)] == [g.movie_id for g in sorted(got, key=lambda g: (-g.quality, g.movie_id))]
    assert sorted(g.rank for g in got) == list(range(1, len(movies) + 1))


def test_nothing_rated_ranks_nothing(spark):
    assert ranking.fair_ranking(spark.createDataFrame([], "user_id long, movie_id long, rating decimal(3,1)")).count() == 0
