"""Corrections to a warehouse in use, once later data shows what earlier loads couldn't know.

Each correction can be started again after a stop, and changes nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import normalize_title, sorted_words
from reelhouse.functions.values import rounded_mean
from reelhouse.operators import cleaning, loading, matching
from reelhouse.operators.reports import movie_sums
from reelhouse.operators.transform import with_lookup_keys
from reelhouse.plans.context import Run
from reelhouse.plans.matching import normalized
from reelhouse.plans.sql_common import GENRES, KEPT_MOVIES, KEPT_RATINGS, MOVIE_ROWS, rounded_mean as rounded_mean_sql, with_ctes
from reelhouse.plans.warehouse import DAILY_TABLES, append_movies, load_all, match_pending, new_warehouse, publish_reviews, store_quarantine
from reelhouse.session import new_run_dir, staged
from reelhouse.sources.landed import RATINGS_COLUMNS
from reelhouse.sources.review_export import write_review
from reelhouse.sources.warehouse import Warehouse

# -- one film under several ids -------------------------------------------------

MERGE_TABLES = {"merged_movie": "movie_id bigint, film bigint"}


def same_films(movie: DataFrame) -> DataFrame:
    """``movie_id`` and ``film``, the smallest id of the same film, for films with several ids.

    Movies are the same film if year and words of the title agree, whatever the case, light
    punctuation and order. Movies without a year or without words are never the same.
    """
    title = normalize_title(F.col("q_title"))
    keyed = with_lookup_keys(movie).where((title != "") & F.col("release_year").isNotNull()).select("movie_id", "release_year", sorted_words(title).alias("words"))
    films = keyed.groupBy("release_year", "words").agg(F.min("movie_id").alias("film"), F.count("*").alias("ids")).where("ids > 1")
    return keyed.join(films, ["release_year", "words"]).select("movie_id", "film")


def merge_films(wh: Warehouse) -> None:
    """Give each film one id; ``merged_movie`` keeps which id each merged one became.

    Only rows of merged films are shuffled. Where ratings of one user and time meet, the
    first loaded one stays. The movie table comes last, so a stopped merge finds the same
    films again. A later load of the same landed lines adds merged ids anew; merge after it.
    """
    wh.schemas.update(MERGE_TABLES)
    wh.create(list(MERGE_TABLES))
    films = staged(same_films(wh.read("movie")), "same-films")
    gone = films.where("movie_id != film")
    if gone.isEmpty():
        return
    further = gone.select(F.col("movie_id").alias("film"), F.col("film").alias("_film"))
    earlier = wh.read("merged_movie").join(gone, "movie_id", "left_anti").join(further, "film", "left")
    wh.replace("merged_movie", earlier.select("movie_id", F.coalesce("_film", "film").alias("film")).unionByName(gone))

    rating = wh.read("rating")
    first = F.min(F.struct("rating_id", "rating")).alias("_first")
    moved = rating.join(films, "movie_id").groupBy("user_id", F.col("film").alias("movie_id"), "rating_ts").agg(first)
    wh.replace("rating", rating.join(films, "movie_id", "left_anti").unionByName(moved.select("_first.rating_id", "user_id", "movie_id", "_first.rating", "rating_ts")))
    links = wh.read("movie_genre")
    moved = links.join(films, "movie_id").select(F.col("film").alias("movie_id"), "genre_id").distinct()
    wh.replace("movie_genre", links.join(films, "movie_id", "left_anti").unionByName(moved))
    wh.replace("movie", wh.read("movie").join(gone, "movie_id", "left_anti"))


def merged_movie_report(wh: Warehouse) -> DataFrame:
    """Each stored movie with the number of ids merged into it, its ratings, their mean and its genre links."""
    merged = wh.read("merged_movie").groupBy(F.col("film").alias("movie_id")).agg(F.count("*").alias("merged"))
    links = wh.read("movie_genre").groupBy("movie_id").agg(F.count("*").alias("genres"))
    movies = wh.read("movie").join(merged, "movie_id", "left").join(movie_sums(wh.read("rating")), "movie_id", "left").join(links, "movie_id", "left")
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    return movies.select("movie_id", "title", number("merged").alias("merged"), number("n").alias("ratings"), rounded_mean(F.col("s10"), F.col("n")).alias("avg_rating"), number("genres").alias("genres"))


def merge_duplicate_movies(spark: SparkSession, root: str) -> DataFrame:
    """A loaded warehouse after each film has got one id with all its ratings and genres."""
    run, wh = Run(spark, root), new_warehouse(spark, "merge-movies")
    load_all(wh, run, run.no_attributes)
    merge_films(wh)
    return merged_movie_report(wh)


# -- ratings that land before their movie -----------------------------------------

HELD_TABLES = {
    **DAILY_TABLES,
    "held_rating": ", ".join(f"{c} {t}" for c, t in RATINGS_COLUMNS.items()),
    "released_rating": "user_id bigint, movie_id bigint, rating_ts timestamp_ntz",
}


def load_and_hold(wh: Warehouse, run: Run) -> None:
    """Load a run without catalog; lines that lack nothing but their movie are also held as they landed."""
    wh.schemas.update(HELD_TABLES)
    wh.create(list(HELD_TABLES))
    store_quarantine(wh, run)
    held = cleaning.ratings_awaiting_movie(run.ratings, run.kept_movies)
    wh.append("held_rating", loading.new_rows(held, wh.read("held_rating"), ["src_file", "src_line"]))
    load_all(wh, run, run.no_attributes)


def release_ratings(wh: Warehouse) -> None:
    """Load held ratings whose movie is stored by now, with their users, and take them out of the quarantine.

    Lines leave the held ones last, so a stopped release starts from the same lines again.
    """
    known = wh.read("movie").select("movie_id")
    held = wh.read("held_rating")
    quarantine, waits = wh.read("quarantine_rating"), F.col("reason") == "unknown_movie"
    settled = quarantine.where(waits).join(known, "movie_id", "left_semi")
    if held.join(known, "movie_id", "left_semi").isEmpty() and settled.isEmpty():
        return
    kept = staged(cleaning.clean_ratings(held, known), "released-ratings")
    wh.append("user_t", loading.load_users(kept, wh.read("user_t")))
    key = ["user_id", "movie_id", "rating_ts"]
    wh.append("released_rating", loading.new_rows(kept.select(*key), wh.read("released_rating"), key))
    wh.append("rating", loading.load_ratings(kept, wh.read("rating")))
    wh.replace("quarantine_rating", quarantine.where(~waits).unionByName(quarantine.where(waits).join(known, "movie_id", "left_anti")))
    wh.replace("held_rating", held.join(known, "movie_id", "left_anti"))


def stored_ratings(wh: Warehouse) -> DataFrame:
    """Stored ratings, and whether each was ``released`` from the quarantine."""
    released = wh.read("released_rating").withColumn("_released", F.lit(True))
    ratings = wh.read("rating").join(released, ["user_id", "movie_id", "rating_ts"], "left")
    return ratings.select("rating_id", "user_id", "movie_id", "rating", "rating_ts", F.col("_released").isNotNull().alias("released"))


def release_quarantined_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All ratings land while only movies with odd ids are known; then the other movies follow."""
    run, wh = Run(spark, root), new_warehouse(spark, "release-ratings")
    every = run.kept_movies = staged(run.kept_movies, "kept-movies")
    early = Run(spark, root)
    early.kept_movies = every.where("movie_id % 2 != 0")
    load_and_hold(wh, early)
    append_movies(wh, run, run.no_attributes)
    release_ratings(wh)
    return stored_ratings(wh)


# -- a catalog that grows -----------------------------------------------------------

SETTLED = (*matching.ACCEPTED, matching.SUGGESTION_ACCEPTED)


def rematch(wh: Warehouse, movie_keys: DataFrame, catalog: DataFrame) -> None:
    """Match stored movies without an accepted match against the whole ``catalog`` again.

    Accepted matches stay, as do rejections while the same record is suggested. Newly
    accepted records fill null attributes of stored movies. The review queue then holds
    exactly the movies in doubt; new and changed suggestions are also exported.
    """
    wh.schemas.update(DAILY_TABLES)
    wh.create(list(DAILY_TABLES))
    state = wh.read("match_state")
    open_ = state.where(~F.col("outcome").isin(*SETTLED)).select("movie_id")
    found = matching.match_cascade(movie_keys.join(open_, "movie_id", "left_semi"), catalog)
    before = state.select("movie_id", F.col("outcome").alias("_outcome"), F.col("catalog_id").alias("_id"), F.col("score").alias("_score"))
    same = F.expr("catalog_id <=> _id and (_outcome = outcome and score <=> _score or _outcome = 'rejected')")
    changed = staged(found.join(before, "movie_id").where(~same).select("movie_id", "outcome", "catalog_id", "score"), "rematched")
    if not changed.isEmpty():
        news = changed.withColumn("run", F.lit(loading.max_id(state, "run") + 1))
        wh.replace("match_state", state.join(changed, "movie_id", "left_anti").unionByName(news))
        state = wh.read("match_state")

    accepted = matching.apply_enrichment(movie_keys, state, catalog)
    if not loading.fillable(wh.read("movie"), accepted).isEmpty():
        wh.replace("movie", loading.fill_missing(wh.read("movie"), accepted))
    queue, stored = staged(matching.review_queue(state, movie_keys, catalog), "review-queue"), wh.read("review")
    fresh = staged(queue.subtract(stored), "reviews")
    if not fresh.isEmpty():
        write_review(fresh, f"{new_run_dir(wh.spark, 'review-export')}/review_json")
    if not fresh.isEmpty() or not stored.subtract(queue).isEmpty():
        wh.replace("review", queue)


def rematch_after_catalog_update(spark: SparkSession, root: str) -> DataFrame:
    """Movies matched while the catalog holds only odd ids, and again once it holds all records."""
    run, early, wh = Run(spark, root), Run(spark, root), new_warehouse(spark, "rematch")
    run.kept_movies = early.kept_movies = staged(run.kept_movies, "kept-movies")
    early.catalog = run.catalog.where("catalog_id % 2 != 0")
    wh.schemas.update(DAILY_TABLES)
    wh.create(list(DAILY_TABLES))
    match_pending(wh, early)
    first = wh.read("match_state")
    append_movies(wh, early, matching.apply_enrichment(early.movie_keys, first, early.catalog))
    publish_reviews(wh, matching.review_queue(first, early.movie_keys, early.catalog))
    rematch(wh, run.movie_keys, run.catalog)
    outcomes = first.select("movie_id", F.col("outcome").alias("first_outcome"))
    return outcomes.join(wh.read("match_state"), "movie_id").select("movie_id", "first_outcome", "outcome", "catalog_id", "score")


# -- reference SQL (DuckDB) ---------------------------------------------------

MERGE_DUPLICATE_MOVIES_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    GENRES,
    KEPT_RATINGS,
    f"""
title_words AS (
  SELECT k.movie_id, p.release_year, {normalized('k.q_title')} AS norm FROM movie_keys k JOIN movie_plain p ON p.movie_id = k.movie_id
),
films AS (
  SELECT movie_id, CASE WHEN norm = '' OR release_year IS NULL THEN movie_id
    ELSE min(movie_id) OVER (PARTITION BY release_year, list_sort(regexp_split_to_array(norm, ' +')), norm = '') END AS film
  FROM title_words
),
film_ratings AS (
  SELECT film, arg_min(r.rating, [r.src_file, lpad(CAST(r.src_line AS VARCHAR), 19, '0')]) AS rating
  FROM kept_lines r JOIN films f ON f.movie_id = r.movie_id GROUP BY r.user_id, film, r.rating_ts
),
film_means AS (SELECT film, count(*) AS ratings, {rounded_mean_sql()} AS avg_rating FROM film_ratings GROUP BY film),
film_genres AS (SELECT film, count(DISTINCT genre_id) AS genres FROM movie_genre g JOIN films f ON f.movie_id = g.movie_id GROUP BY film)""",
    body="""
SELECT m.movie_id, m.title, (SELECT count(*) - 1 FROM films f WHERE f.film = m.movie_id) AS merged,
       coalesce(r.ratings, 0) AS ratings, r.avg_rating, coalesce(g.genres, 0) AS genres
FROM kept_movies m JOIN films f ON f.movie_id = m.movie_id AND f.film = m.movie_id
LEFT JOIN film_means r ON r.film = m.movie_id LEFT JOIN film_genres g ON g.film = m.movie_id""",
)

RELEASE_QUARANTINED_RATINGS_SQL = with_ctes(
    KEPT_MOVIES,
    KEPT_RATINGS,
    body="""
SELECT row_number() OVER (ORDER BY movie_id % 2 = 0, src_file, src_line) AS rating_id, user_id, movie_id, rating, rating_ts, movie_id % 2 = 0 AS released
FROM kept_lines""",
)
