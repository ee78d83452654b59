"""Load rules: batch gate, incremental day loads, integrity reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fixture import CATALOG, MOVIES, write_landed
from reelhouse.operators import cleaning, integrity
from reelhouse.plans import warehouse
from reelhouse.plans.context import Run


def test_bad_batch_writes_nothing(spark, scratch):
    # A null rating and an unknown movie, made up for the test.
    root = write_landed(spark, scratch, ratings=[(1, 1, 4.0, 100), (2, 1, None, 200), (3, 99, 3.0, 300)])
    run = Run(spark, root)
    wh = warehouse.new_warehouse(spark, "test-gate")
    reasons = sorted(r.reason for r in warehouse.load_checked_batch(wh, run).collect())
    assert reasons == ["missing_rating", "unknown_movie"]
    assert all(wh.count(t) == 0 for t in ["user_t", "movie", "genre", "movie_genre", "rating"])


def test_clean_batch_loads(spark, scratch):
    root = write_landed(spark, scratch)
    wh = warehouse.new_warehouse(spark, "test-gate-ok")
    assert warehouse.load_checked_batch(wh, Run(spark, root)).count() == 0
    assert wh.count("rating") == 8


def test_incremental_resumes_and_equals_full_load(spark, scratch):
    # Three landing days, with a correction on the second day that must lose.
    ratings = [(1, 1, 4.0, 100), (2, 2, 3.0, 200), (1, 1, 1.0, 100), (3, 3, 5.0, 300), (1, 1, 2.5, 400)]
    root = write_landed(spark, scratch, ratings=ratings)
    lines = spark.read.parquet(f"{root}/ratings.parquet")
    day = F.concat(F.lit("ratings/2001-09-1"), (F.col("src_line") % 3).cast("string"), F.lit("/drop-0.csv"))
    lines.withColumn("src_file", day).write.parquet(f"{root}/ratings_by_day.parquet")
    spark.read.parquet(f"{root}/ratings_by_day.parquet").write.mode("overwrite").parquet(f"{scratch}/r2")
    staged = f"{scratch}/days"
    write_landed(spark, staged)
    spark.read.parquet(f"{scratch}/r2").write.mode("overwrite").parquet(f"{staged}/ratings.parquet")
    run = Run(spark, staged)
    wh = warehouse.new_warehouse(spark, "test-incremental")
    warehouse.load_ratings_by_day(wh, run, days_per_job=1, stop_after_jobs=1)
    assert wh.count("rating_batch") == 1
    warehouse.load_ratings_by_day(wh, run, days_per_job=1)
    warehouse.load_ratings_by_day(wh, run, days_per_job=1)
    got = {(r.user_id, r.movie_id, r.rating, r.rating_ts) for r in wh.read("rating").collect()}
    want = {(r.user_id, r.movie_id, r.rating, r.rating_ts) for r in run.rating.collect()}
    assert got == want
    ids = [r.rating_id for r in wh.read("rating").collect()]
    assert len(ids) == len(set(ids))


def test_days_on_one_warehouse(spark, scratch):
    """A later day with more catalog records fills nulls and matches pending movies; a repeated day changes nothing."""
    first = Run(spark, write_landed(spark, f"{scratch}/first", movies=MOVIES[:2], catalog=CATALOG[4:]))
    second = Run(spark, write_landed(spark, f"{scratch}/second"))
    wh = warehouse.new_warehouse(spark, "test-days")
    warehouse.load_all(wh, first)  # loaded before anything could be matched
    assert {r.director for r in wh.read("movie").collect()} == {None}
    warehouse.run_day(wh, second)
    state = {r.movie_id: r.run for r in wh.read("match_state").collect()}
    movies = {r.movie_id: r.director for r in wh.read("movie").collect()}
    assert movies[1] == "Ada Reyes" and movies[2] is None and set(state.values()) == {1} and len(state) == len(MOVIES)
    tables = [*warehouse.WAREHOUSE_TABLES, *warehouse.DAILY_TABLES]
    before = {t: sorted(map(str, wh.read(t).collect())) for t in tables}
    warehouse.run_day(wh, second)
    assert {t: sorted(map(str, wh.read(t).collect())) for t in tables} == before


def test_key_and_row_violations(spark):
    t = {
        "user_t": spark.createDataFrame([(1, "User_1"), (1, "User_1")], "user_id bigint, username string"),
        "movie": spark.createDataFrame(
            [(1, None, None, "x" * 301, None, "y" * 51, "1990s")],
            "movie_id bigint, title string, release_year int, director string, plot string, box_office string, decade string",
        ),
        "genre": spark.createDataFrame([(1, "Drama")], "genre_id int, genre_name string"),
        "movie_genre": spark.createDataFrame([(1, 1), (2, 1)], "movie_id bigint, genre_id int"),
        "rating": spark.createDataFrame(
            [(1, 1, 1, Decimal("4.0"), None), (2, 9, 1, Decimal("3.0"), None)],
            "rating_id bigint, user_id bigint, movie_id bigint, rating decimal(3,1), rating_ts timestamp_ntz",
        ),
    }
    keys = {(r.table_name, r.rule, r.key_text) for r in integrity.key_violations(t).collect()}
    assert ("user_t", "duplicate_key", "1") in keys
    assert ("movie_genre", "orphan", "2|1") in keys
    assert ("rating", "orphan", "2") in keys
    rows = {(r.table_name, r.rule) for r in integrity.row_violations(t).collect()}
    assert {("movie", "null_title"), ("movie", "director_too_long"), ("movie", "box_office_too_long")} <= rows


def test_files_without_a_landing_day_are_loaded_too(spark, scratch):
    root = write_landed(spark, f"{scratch}/a")
    lines = spark.read.parquet(f"{root}/ratings.parquet")
    lines.withColumn("src_file", F.when(F.col("src_line") > 5, "other/drop.csv").otherwise(F.col("src_file"))).write.parquet(f"{scratch}/b/ratings.parquet")
    spark.read.parquet(f"{root}/movies.parquet").write.parquet(f"{scratch}/b/movies.parquet")
    wh = warehouse.new_warehouse(spark, "test-names")
    warehouse.load_ratings_by_day(wh, Run(spark, f"{scratch}/b"))
    assert wh.count("rating") == 8


def test_lines_without_time_keep_the_first_rating_of_a_known_movie(spark):
    rows = [(1, 1, 4.0, "f", 2), (1, 1, 2.0, "f", 1), (1, 9, 3.0, "f", 3), (2, 1, 9.0, "f", 4), (None, 1, 3.0, "f", 5)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, src_file string, src_line long")
    now = dt.datetime(2026, 1, 2, 3, 4, 5)
    kept = cleaning.clean_ratings_at(ratings, spark.createDataFrame([(1,)], "movie_id long"), now).collect()
    assert [tuple(r) for r in kept] == [(1, 1, Decimal("2.0"), now, "f", 1)]
