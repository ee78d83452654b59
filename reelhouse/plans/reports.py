"""Rating reports over the warehouse built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import audience, reports
from reelhouse.plans.context import Run
from reelhouse.plans.sql_common import (
    GENRES,
    KEPT_MOVIES,
    KEPT_RATINGS,
    MOVIE_ROWS,
    mean_double,
    rounded_mean,
    with_ctes,
)


def top_rated_movie(spark: SparkSession, root: str) -> DataFrame:
    """The title with the best mean rating, pooling movies that share it."""
    run = Run(spark, root)
    return reports.top_rated_movie(run.movie_plain, run.rating)


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """The five genres with the best mean rating."""
    run = Run(spark, root)
    return reports.top_genres(run.rating, run.movie_genre, run.genre)


def top_director(spark: SparkSession, root: str) -> DataFrame:
    """The director credited on the most stored movies."""
    return reports.top_director(Run(spark, root).movie)


def rating_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating by release year, oldest first."""
    run = Run(spark, root)
    return reports.rating_by_release_year(run.movie_plain, run.rating)


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, raters, mean, range and time span of each rated movie's ratings."""
    return reports.movie_rating_stats(Run(spark, root).rating)


def top_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The three best-rated movies of every genre."""
    run = Run(spark, root)
    return reports.top_movies_per_genre(run.movie_plain, run.rating, run.movie_genre, run.genre)


def director_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each director's movies and the mean rating they received."""
    run = Run(spark, root)
    return reports.director_mean_rating(run.movie, run.rating)


def genre_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per genre and release year."""
    run = Run(spark, root)
    return reports.genre_year_trend(run.movie_plain, run.rating, run.movie_genre, run.genre)


def rating_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and volume by release decade."""
    run = Run(spark, root)
    return reports.rating_by_decade(run.movie_plain, run.rating)


def rating_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Kept ratings per star value."""
    return reports.rating_value_histogram(Run(spark, root).rating)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's rating volume, mean, time span and re-rated movies."""
    return reports.user_activity(Run(spark, root).rating)


def monthly_rating_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rating volume and mean per calendar month."""
    return reports.monthly_rating_volume(Run(spark, root).rating)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late kept rating lines land, per landing day."""
    return reports.late_arrivals(Run(spark, root).kept_lines)


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles held by several movie ids."""
    return reports.shared_titles(Run(spark, root).kept_movies)


def rerated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """User and movie pairs rated at more than one time."""
    return reports.rerated_pairs(Run(spark, root).rating)


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Stored movies with no kept rating."""
    run = Run(spark, root)
    return reports.unrated_movies(run.movie_plain, run.rating)


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Movies carrying each pair of genres."""
    run = Run(spark, root)
    return reports.genre_cooccurrence(run.movie_genre, run.genre)


def user_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each user's rating count and mean per genre."""
    run = Run(spark, root)
    return reports.user_genre_profile(run.rating, run.movie_genre, run.genre)


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The twenty movies with the most kept ratings."""
    run = Run(spark, root)
    return reports.most_rated_movies(run.movie_plain, run.rating)


def enriched_movie_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored movie with its match outcome, review suggestion and rating summary."""
    run = Run(spark, root)
    return reports.enriched_movie_report(run.movie, run.rating, run.outcomes, run.review)


def genre_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    """Standard deviation and quartiles of the ratings of each genre, next to their mean."""
    run = Run(spark, root)
    return reports.genre_rating_spread(run.rating, run.movie_genre, run.genre)


def user_rating_bias(spark: SparkSession, root: str) -> DataFrame:
    """How much each user rates above or below the means of their movies."""
    return reports.user_rating_bias(Run(spark, root).rating)


def movies_rated_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies that share most of each movie's audience."""
    return audience.movies_rated_together(Run(spark, root).rating)


# -- reference SQL (DuckDB) ---------------------------------------------------

_BASE = (KEPT_MOVIES, KEPT_RATINGS, MOVIE_ROWS)
_GENRE_BASE = (KEPT_MOVIES, KEPT_RATINGS, MOVIE_ROWS, GENRES)

TOP_RATED_MOVIE_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT m.title, {rounded_mean('r.rating')} AS avg_rating
FROM movie_plain m JOIN rating r ON m.movie_id = r.movie_id
GROUP BY m.title ORDER BY avg_rating DESC, m.title LIMIT 1""",
)
TOP_GENRES_SQL = with_ctes(
    *_GENRE_BASE,
    body=f"""
SELECT g.genre_name, {rounded_mean('r.rating')} AS avg_rating
FROM rating r JOIN movie_genre mg ON r.movie_id = mg.movie_id JOIN genre g ON mg.genre_id = g.genre_id
GROUP BY g.genre_name ORDER BY avg_rating DESC, g.genre_name LIMIT 5""",
)
RATING_BY_RELEASE_YEAR_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT m.release_year, {rounded_mean('r.rating')} AS avg_rating
FROM movie_plain m JOIN rating r ON m.movie_id = r.movie_id
WHERE m.release_year IS NOT NULL GROUP BY m.release_year ORDER BY m.release_year""",
)
MOVIE_RATING_STATS_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, {mean_double()} AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, min(rating_ts) AS first_ts, max(rating_ts) AS last_ts
FROM rating GROUP BY movie_id""",
)
TOP_MOVIES_PER_GENRE_SQL = with_ctes(
    *_GENRE_BASE,
    body=f"""
SELECT genre_name, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, ratings FROM (
  SELECT g.genre_name, s.movie_id, m.title, s.avg_rating, s.ratings,
         row_number() OVER (PARTITION BY g.genre_name ORDER BY s.avg_rating DESC, s.ratings DESC, s.movie_id) AS rank
  FROM (SELECT movie_id, count(*) AS ratings, {rounded_mean()} AS avg_rating FROM rating GROUP BY movie_id) s
  JOIN movie_genre mg ON s.movie_id = mg.movie_id JOIN genre g ON mg.genre_id = g.genre_id
  JOIN movie_plain m ON m.movie_id = s.movie_id)
WHERE rank <= 3""",
)
GENRE_YEAR_TREND_SQL = with_ctes(
    *_GENRE_BASE,
    body=f"""
SELECT g.genre_name, m.release_year, count(*) AS ratings, {rounded_mean('r.rating')} AS avg_rating
FROM rating r JOIN movie_genre mg ON r.movie_id = mg.movie_id JOIN genre g ON mg.genre_id = g.genre_id
JOIN movie_plain m ON m.movie_id = r.movie_id
WHERE m.release_year IS NOT NULL GROUP BY g.genre_name, m.release_year""",
)
RATING_BY_DECADE_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT m.decade, count(DISTINCT r.movie_id) AS movies, count(*) AS ratings, {rounded_mean('r.rating')} AS avg_rating
FROM rating r JOIN movie_plain m ON m.movie_id = r.movie_id
WHERE m.decade IS NOT NULL GROUP BY m.decade""",
)
RATING_VALUE_HISTOGRAM_SQL = with_ctes(
    *_BASE, body="SELECT rating, count(*) AS ratings, count(DISTINCT user_id) AS users FROM rating GROUP BY rating"
)
USER_ACTIVITY_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT r.user_id, count(*) AS ratings, count(DISTINCT r.movie_id) AS movies, {mean_double('r.rating')} AS avg_rating,
       min(r.rating_ts) AS first_ts, max(r.rating_ts) AS last_ts, max(p.rerated) AS rerated
FROM rating r JOIN (
  SELECT user_id, count(*) FILTER (WHERE n >= 2) AS rerated
  FROM (SELECT user_id, movie_id, count(*) AS n FROM rating GROUP BY user_id, movie_id) GROUP BY user_id) p
  ON r.user_id = p.user_id
GROUP BY r.user_id""",
)
MONTHLY_RATING_VOLUME_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT CAST(date_trunc('month', rating_ts) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, {mean_double()} AS avg_rating
FROM rating GROUP BY 1""",
)
LATE_ARRIVALS_SQL = with_ctes(
    *_BASE,
    body="""
SELECT landed_date, count(*) AS lines, count(*) FILTER (WHERE delay > 86400) AS late_lines,
       CAST(floor(max(delay) / 86400) AS BIGINT) AS max_delay_days
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, CAST(floor(epoch(landed_at)) AS BIGINT) - ts AS delay
      FROM kept_lines)
GROUP BY landed_date""",
)
SHARED_TITLES_SQL = with_ctes(
    KEPT_MOVIES,
    body="""
SELECT title, count(*) AS movie_ids, min(movie_id) AS min_movie_id, max(movie_id) AS max_movie_id
FROM kept_movies GROUP BY title HAVING count(*) >= 2""",
)
RERATED_PAIRS_SQL = with_ctes(
    *_BASE,
    body="""
SELECT user_id, movie_id, count(*) AS times, arg_min(rating, rating_ts) AS first_rating,
       arg_max(rating, rating_ts) AS last_rating, min(rating_ts) AS first_ts, max(rating_ts) AS last_ts
FROM rating GROUP BY user_id, movie_id HAVING count(*) >= 2""",
)
UNRATED_MOVIES_SQL = with_ctes(
    *_BASE,
    body="""
SELECT movie_id, title, release_year FROM movie_plain
WHERE movie_id NOT IN (SELECT movie_id FROM rating)""",
)
GENRE_COOCCURRENCE_SQL = with_ctes(
    *_GENRE_BASE,
    body="""
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS movies
FROM (SELECT mg.movie_id, g.genre_name FROM movie_genre mg JOIN genre g USING (genre_id)) a
JOIN (SELECT mg.movie_id, g.genre_name FROM movie_genre mg JOIN genre g USING (genre_id)) b
  ON a.movie_id = b.movie_id AND a.genre_name < b.genre_name
GROUP BY 1, 2""",
)
USER_GENRE_PROFILE_SQL = with_ctes(
    *_GENRE_BASE,
    body=f"""
SELECT r.user_id, g.genre_name, count(*) AS ratings, {mean_double('r.rating')} AS avg_rating
FROM rating r JOIN movie_genre mg ON r.movie_id = mg.movie_id JOIN genre g ON mg.genre_id = g.genre_id
GROUP BY r.user_id, g.genre_name""",
)
MOST_RATED_MOVIES_SQL = with_ctes(
    *_BASE,
    body="""
SELECT CAST(row_number() OVER (ORDER BY c.ratings DESC, c.movie_id) AS INTEGER) AS rank, c.movie_id, m.title,
       c.ratings, c.ratings / (SELECT count(*) FROM rating) AS share
FROM (SELECT movie_id, count(*) AS ratings FROM rating GROUP BY movie_id) c
LEFT JOIN movie_plain m ON m.movie_id = c.movie_id
ORDER BY c.ratings DESC, c.movie_id LIMIT 20""",
)
STREAM_MOVIE_MEANS_SQL = with_ctes(
    *_BASE, body=f"SELECT movie_id, count(*) AS ratings, {mean_double()} AS avg_rating FROM rating GROUP BY movie_id"
)
GENRE_RATING_SPREAD_SQL = with_ctes(
    *_GENRE_BASE,
    body=f"""
SELECT genre_name, count(*) AS ratings, {rounded_mean()} AS avg_rating, stddev_samp(CAST(rating AS DOUBLE)) AS stddev,
       quantile_disc(rating, 0.25) AS q1, quantile_disc(rating, 0.5) AS median, quantile_disc(rating, 0.75) AS q3
FROM rating r JOIN movie_genre mg ON r.movie_id = mg.movie_id JOIN genre g ON mg.genre_id = g.genre_id
GROUP BY genre_name""",
)
USER_RATING_BIAS_SQL = with_ctes(
    *_BASE,
    body="""
SELECT user_id, count(*) AS ratings, CASE WHEN abs(avg(r.rating - m.mean)) < 1e-9 THEN 0 ELSE avg(r.rating - m.mean) END AS bias
FROM (SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating FROM rating) r
JOIN (SELECT movie_id, avg(CAST(rating AS DOUBLE)) AS mean FROM rating GROUP BY movie_id) m ON r.movie_id = m.movie_id
GROUP BY user_id""",
)
MOVIES_RATED_TOGETHER_SQL = with_ctes(
    *_BASE,
    """
rater AS (SELECT DISTINCT user_id, movie_id FROM rating),
raters AS (SELECT movie_id, count(*) AS n FROM rater GROUP BY movie_id),
shared AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common
  FROM rater a JOIN rater b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
),
scored AS (
  SELECT shared.*, common / (a.n + b.n - common) AS overlap
  FROM shared JOIN raters a ON a.movie_id = shared.movie_id JOIN raters b ON b.movie_id = shared.other_movie_id
)""",
    body="""
SELECT movie_id, rank, other_movie_id, common, overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY overlap DESC, other_movie_id) AS rank FROM scored)
WHERE rank <= 10""",
)
