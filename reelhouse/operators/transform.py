"""Derived movie attributes: lookup keys, release year, decade, genre tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import decade_label, genre_tokens, release_year, split_title_year, strip_ws


def with_lookup_keys(movies: DataFrame) -> DataFrame:
    """Add ``q_title`` and ``q_year``, the text sent to the title catalog."""
    q_title, q_year = split_title_year(F.col("title"))
    return movies.withColumns({"q_title": q_title, "q_year": q_year})


def split_titles(kept_movies: DataFrame) -> DataFrame:
    return with_lookup_keys(kept_movies).select("movie_id", "q_title", "q_year")


def with_release_year(movies: DataFrame) -> DataFrame:
    y = release_year(F.col("title"))
    return movies.withColumn("release_year", y).withColumn("decade", decade_label(F.col("release_year")))


def release_years(kept_movies: DataFrame) -> DataFrame:
    return with_release_year(kept_movies).select("movie_id", "release_year", "decade")


def explode_genres(kept_movies: DataFrame) -> DataFrame:
    """One row per genre token: ``movie_id, pos, genre`` plus source order.

    Tokens are stripped; case, repeats, empty tokens and placeholder labels
    stay. Null or blank genre text gives no rows.
    """
    return kept_movies.select(
        "movie_id",
        "src_file",
        "src_line",
        F.posexplode(genre_tokens(F.col("genres"))).alias("pos", "token"),
    ).select("movie_id", "pos", strip_ws(F.col("token")).alias("genre"), "src_file", "src_line")
