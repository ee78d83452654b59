"""The lazily built stages of one warehouse run over a folder of landed tables.

Each property is a DataFrame plan built once per run and shared by the
reports. Kept ratings, matching outcomes and genre ids are computed when they are
first asked for; everything else waits until a result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import cleaning, loading, matching, transform
from reelhouse.session import staged
from reelhouse.sources.landed import read_landed


class Run:
    """The stages of a run over ``root``, which holds the landed tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def empty(self, ddl: str) -> DataFrame:
        return self.spark.createDataFrame([], ddl)

    # -- landed inputs --------------------------------------------------------
    @cached_property
    def movies(self) -> DataFrame:
        return read_landed(self.spark, self.root, "movies")

    @cached_property
    def ratings(self) -> DataFrame:
        return read_landed(self.spark, self.root, "ratings")

    @cached_property
    def catalog(self) -> DataFrame:
        return read_landed(self.spark, self.root, "title_catalog")

    @cached_property
    def lookup_log(self) -> DataFrame:
        return read_landed(self.spark, self.root, "lookup_log")

    # -- cleaned staging ----------------------------------------------------
    @cached_property
    def kept_movies(self) -> DataFrame:
        return cleaning.clean_movies(self.movies)

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Kept rating lines with source position, ``ts`` and ``landed_at``, written once for all later steps."""
        return staged(cleaning.clean_ratings(self.ratings, self.kept_movies), "kept-ratings")

    @cached_property
    def rating(self) -> DataFrame:
        """Kept ratings as the fact table holds them, without the surrogate id."""
        return self.kept_lines.select("user_id", "movie_id", "rating", "rating_ts")

    @cached_property
    def movie_keys(self) -> DataFrame:
        return transform.with_lookup_keys(self.kept_movies).select(
            "movie_id", "q_title", "q_year", "src_file", "src_line"
        )

    @cached_property
    def genre_tokens(self) -> DataFrame:
        return transform.explode_genres(self.kept_movies)

    # -- matching -----------------------------------------------------------
    @cached_property
    def outcomes(self) -> DataFrame:
        return matching.match_cascade(self.movie_keys, self.catalog)

    @cached_property
    def enrichment(self) -> DataFrame:
        return matching.apply_enrichment(self.movie_keys, self.outcomes, self.catalog)

    @cached_property
    def review(self) -> DataFrame:
        return matching.review_queue(self.outcomes, self.movie_keys, self.catalog)

    # -- warehouse rows on an empty warehouse ---------------------------------
    @cached_property
    def genre(self) -> DataFrame:
        return loading.load_genres(self.genre_tokens, self.empty("genre_id int, genre_name string"))

    @cached_property
    def movie_genre(self) -> DataFrame:
        return loading.bridge_rows(self.genre_tokens, self.genre)

    @cached_property
    def no_attributes(self) -> DataFrame:
        """Kept movies with null catalog attributes, for loads without a catalog."""
        return self.kept_movies.select("movie_id", *[F.lit(None).cast("string").alias(c) for c in ("director", "plot", "box_office")])

    @cached_property
    def movie_plain(self) -> DataFrame:
        """Movie rows without catalog attributes, for reports that need none."""
        return loading.movie_rows(self.kept_movies, self.no_attributes)

    @cached_property
    def movie(self) -> DataFrame:
        return loading.movie_rows(self.kept_movies, self.enrichment)

    @cached_property
    def user_t(self) -> DataFrame:
        return loading.users_from_ratings(self.kept_lines)
