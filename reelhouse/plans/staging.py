"""Jobs that validate landed lines and stage the kept ones.

Each job takes the Spark session and the folder holding the landed tables.
Jobs that stage data write their quarantine and staging tables into a fresh
folder under the shared root and return the staged table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import cleaning, transform
from reelhouse.plans.context import Run
from reelhouse.plans.sql_common import (
    GENRES,
    KEPT_MOVIES,
    KEPT_RATINGS,
    MOVIE_QUARANTINE,
    MOVIE_ROWS,
    RATING_QUARANTINE,
    with_ctes,
)
from reelhouse.session import new_run_dir
from reelhouse.sources.landed import read_movies_csv, read_ratings_csv

MOVIE_QUARANTINE_COLUMNS = ["src_file", "src_line", "movie_id", "title", "reason"]
RATING_QUARANTINE_COLUMNS = ["src_file", "src_line", "user_id", "movie_id", "rating", "reason"]
KEPT_MOVIE_COLUMNS = ["movie_id", "title", "genres", "src_file", "src_line"]
KEPT_RATING_COLUMNS = ["user_id", "movie_id", "rating", "rating_ts", "src_file", "src_line"]


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, which also cuts its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed movie lines, quarantine the invalid ones, stage the first valid line per id."""
    run = Run(spark, root)
    out = new_run_dir(spark, "clean-movies")
    stage(run_quarantine_movies(run), f"{out}/quarantine_movies")
    return stage(run.kept_movies.select(*KEPT_MOVIE_COLUMNS), f"{out}/movies")


def run_quarantine_movies(run: Run) -> DataFrame:
    return cleaning.quarantine_movies(run.movies).select(*MOVIE_QUARANTINE_COLUMNS)


def quarantine_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid landed movie line with the rule it breaks."""
    return run_quarantine_movies(Run(spark, root))


def run_quarantine_ratings(run: Run) -> DataFrame:
    return cleaning.quarantine_ratings(run.ratings, run.kept_movies).select(*RATING_QUARANTINE_COLUMNS)


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed rating lines, quarantine invalid ones, stage the first valid line per key."""
    run = Run(spark, root)
    out = new_run_dir(spark, "clean-ratings")
    stage(run_quarantine_ratings(run), f"{out}/quarantine_ratings")
    return stage(run.kept_lines.select(*KEPT_RATING_COLUMNS), f"{out}/ratings")


def quarantine_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid landed rating line with the rule it breaks."""
    return run_quarantine_ratings(Run(spark, root))


def stage_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """All movie lines of CSV files, staged; those with a null or unreadable id also go to a quarantine table."""
    out = new_run_dir(spark, "movies-csv")
    lines = stage(read_movies_csv(spark, path), f"{out}/movies")
    lines.where("movie_id is null").write.parquet(f"{out}/quarantine")
    return lines


def stage_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """All rating lines of CSV files, staged; those with an unreadable field also go to a quarantine table."""
    out = new_run_dir(spark, "ratings-csv")
    lines = stage(read_ratings_csv(spark, path), f"{out}/ratings")
    lines.where("bad_fields > 0").write.parquet(f"{out}/quarantine")
    return lines


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines per table and rule, for the daily data-quality report."""
    run = Run(spark, root)
    m = run_quarantine_movies(run).select(F.lit("movie").alias("table_name"), "reason")
    r = run_quarantine_ratings(run).select(F.lit("rating").alias("table_name"), "reason")
    return m.unionByName(r).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def split_title_year(spark: SparkSession, root: str) -> DataFrame:
    """The lookup title and year text of each kept movie."""
    return transform.split_titles(Run(spark, root).kept_movies)


def release_year_decade(spark: SparkSession, root: str) -> DataFrame:
    """The stored release year and decade label of each kept movie."""
    return transform.release_years(Run(spark, root).kept_movies)


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre token of each kept movie."""
    return Run(spark, root).genre_tokens.select("movie_id", "pos", "genre")


def ignored_movie_updates(spark: SparkSession, root: str) -> DataFrame:
    """Landed movie lines that repeat a kept id with other content."""
    run = Run(spark, root)
    return cleaning.ignored_movie_updates(run.movies, run.kept_movies)


def ignored_rating_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines that repeat a kept user, movie and second with another value."""
    run = Run(spark, root)
    return cleaning.ignored_rating_corrections(run.ratings, run.kept_movies, run.kept_lines)


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of the landed lines of each file, to prove that loading loses nothing."""
    run = Run(spark, root)
    movies = cleaning.movie_line_fates(run.movies, run.kept_movies).withColumn("table_name", F.lit("movie"))
    ratings = cleaning.rating_line_fates(run.ratings, run.kept_movies, run.kept_lines).withColumn("table_name", F.lit("rating"))
    return movies.unionByName(ratings).select("table_name", "src_file", "landed", "copies", "quarantined", "ignored", "kept")


# -- reference SQL (DuckDB) ---------------------------------------------------

CLEAN_MOVIES_SQL = with_ctes(KEPT_MOVIES, body="SELECT * FROM kept_movies")
QUARANTINE_MOVIES_SQL = with_ctes(MOVIE_QUARANTINE, body="SELECT * FROM movie_quarantine")
CLEAN_RATINGS_SQL = with_ctes(
    KEPT_MOVIES, KEPT_RATINGS, body="SELECT user_id, movie_id, rating, rating_ts, src_file, src_line FROM kept_lines"
)
QUARANTINE_RATINGS_SQL = with_ctes(KEPT_MOVIES, KEPT_RATINGS, RATING_QUARANTINE, body="SELECT * FROM rating_quarantine")
QUARANTINE_SUMMARY_SQL = with_ctes(
    KEPT_MOVIES,
    KEPT_RATINGS,
    MOVIE_QUARANTINE,
    RATING_QUARANTINE,
    body="""
SELECT 'movie' AS table_name, reason, count(*) AS lines FROM movie_quarantine GROUP BY reason
UNION ALL
SELECT 'rating', reason, count(*) FROM rating_quarantine GROUP BY reason""",
)
SPLIT_TITLE_YEAR_SQL = with_ctes(KEPT_MOVIES, MOVIE_ROWS, body="SELECT movie_id, q_title, q_year FROM movie_keys")
RELEASE_YEAR_DECADE_SQL = with_ctes(
    KEPT_MOVIES, MOVIE_ROWS, body="SELECT movie_id, release_year, decade FROM movie_plain"
)
EXPLODE_GENRES_SQL = with_ctes(KEPT_MOVIES, GENRES, body="SELECT movie_id, pos, genre FROM genre_tokens")
IGNORED_MOVIE_UPDATES_SQL = with_ctes(
    KEPT_MOVIES,
    body="""
SELECT DISTINCT v.movie_id, v.src_file, v.src_line, k.title AS kept_title,
       v.title AS ignored_title, v.genres AS ignored_genres
FROM movie_lines v JOIN kept_movies k ON v.movie_id = k.movie_id
WHERE v.valid AND (v.src_file <> k.src_file OR v.src_line <> k.src_line)
  AND (v.title IS DISTINCT FROM k.title OR v.genres IS DISTINCT FROM k.genres)""",
)
IGNORED_RATING_CORRECTIONS_SQL = with_ctes(
    KEPT_MOVIES,
    KEPT_RATINGS,
    body="""
SELECT DISTINCT v.user_id, v.movie_id, v.rating_ts, v.src_file, v.src_line,
       k.rating AS kept_rating, v.rating_value AS ignored_rating
FROM valid_rating_lines v JOIN kept_lines k
  ON v.user_id = k.user_id AND v.movie_id = k.movie_id AND v.ts = k.ts
WHERE (v.src_file <> k.src_file OR v.src_line <> k.src_line) AND v.rating_value <> k.rating""",
)
STREAM_RATING_LOAD_SQL = with_ctes(
    KEPT_MOVIES, KEPT_RATINGS, body="SELECT user_id, movie_id, rating, rating_ts FROM kept_lines"
)
LANDING_RECONCILIATION_SQL = with_ctes(
    KEPT_MOVIES,
    KEPT_RATINGS,
    MOVIE_QUARANTINE,
    RATING_QUARANTINE,
    """
landed AS (
  SELECT 'movie' AS table_name, src_file, src_line, count(*) AS n FROM movies GROUP BY ALL
  UNION ALL SELECT 'rating', src_file, src_line, count(*) FROM ratings GROUP BY ALL
),
bad AS (
  SELECT DISTINCT 'movie' AS table_name, src_file, src_line FROM movie_quarantine
  UNION ALL SELECT DISTINCT 'rating', src_file, src_line FROM rating_quarantine
),
held AS (SELECT 'movie' AS table_name, src_file, src_line FROM kept_movies UNION ALL SELECT 'rating', src_file, src_line FROM kept_lines)""",
    body="""
SELECT l.table_name, l.src_file, CAST(sum(n) AS BIGINT) AS landed, CAST(sum(n - 1) AS BIGINT) AS copies, count(b.src_line) AS quarantined,
       count(*) FILTER (WHERE b.src_line IS NULL AND h.src_line IS NULL) AS ignored, count(h.src_line) AS kept
FROM landed l LEFT JOIN bad b USING (table_name, src_file, src_line) LEFT JOIN held h USING (table_name, src_file, src_line)
GROUP BY l.table_name, l.src_file""",
)
