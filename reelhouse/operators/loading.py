"""Idempotent loads into the warehouse tables.

A load only ever inserts keys that are not stored yet: a stored row always
wins over an incoming one, and within one batch the first row in source
order wins. Surrogate ids continue above the stored maximum, in source
order, without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.values import username
from reelhouse.operators.transform import with_release_year
from reelhouse.session import cut


def new_rows(incoming: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows whose key is not stored. Keys holding a null never conflict."""
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    stored = existing.select(*key).where(complete)
    return incoming.join(stored, key, "left_anti")


def assign_sequential_ids(df: DataFrame, order: list[str], id_col: str, start: int) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, without gaps.

    A global window would put every row into one task. Instead rows are
    range-partitioned and sorted on ``order``, tagged with a per-partition
    position, and checkpointed so the numbering sees one fixed partitioning.
    The row count of each partition (one small row per partition) then gives
    its offset, which is joined back. ``order`` must be unique per row.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut(ordered.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the partition count bounds this window.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + local + 1).cast("long"))
        .drop("_pos", "_part", "_offset")
    )


def running_sum(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum ``name`` of ``value`` over all rows before each row in ``order``, which must be unique.

    Sums run within range partitions, one a task; one row per partition gives what came before it.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut(ordered.withColumn("_part", F.spark_partition_id()))
    sums = tagged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as partitions
    before = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("_before")
    return tagged.join(F.broadcast(before), "_part").withColumn(name, total.cast("long")).drop("_part", "_before")


def max_id(existing: DataFrame, id_col: str) -> int:
    return existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def users_from_ratings(kept_ratings: DataFrame) -> DataFrame:
    return kept_ratings.select("user_id").distinct().select("user_id", username(F.col("user_id")).alias("username"))


def load_users(kept_ratings: DataFrame, existing: DataFrame) -> DataFrame:
    """New user rows: everyone with a kept rating who is not stored yet."""
    return new_rows(users_from_ratings(kept_ratings), existing, ["user_id"])


def load_genres(genre_tokens: DataFrame, existing: DataFrame) -> DataFrame:
    """New genre rows with ids in order of first appearance.

    A token's order is its movie's kept line in source order, then its
    position in the list. Names compare exactly.
    """
    first_seen = genre_tokens.groupBy(F.col("genre").alias("genre_name")).agg(
        F.min(F.struct("src_file", "src_line", "pos")).alias("_o")
    )
    fresh = new_rows(first_seen, existing, ["genre_name"]).select(
        "genre_name", "_o.src_file", "_o.src_line", "_o.pos"
    )
    start = max_id(existing, "genre_id")
    ided = assign_sequential_ids(fresh, ["src_file", "src_line", "pos"], "genre_id", start)
    return ided.select(F.col("genre_id").cast("int"), "genre_name")


def movie_rows(kept_movies: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Movie rows: every kept movie, with release year, decade and accepted attributes."""
    e = enrichment.select("movie_id", "director", "plot", "box_office")
    return with_release_year(kept_movies).join(e, "movie_id", "left").select(
        "movie_id", "title", "release_year", "director", "plot", "box_office", "decade"
    )


def load_movies(kept_movies: DataFrame, enrichment: DataFrame, existing: DataFrame) -> DataFrame:
    """New movie rows; stored movies keep their values."""
    return new_rows(movie_rows(kept_movies, enrichment), existing, ["movie_id"])


def fillable(stored: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Stored movies with a null attribute for which there is an accepted value."""
    gaps = stored.where("director is null or plot is null or box_office is null")
    e = enrichment.select("movie_id", F.struct("director", "plot", "box_office").alias("_new"))
    fills = " or ".join(f"({c} is null and _new.{c} is not null)" for c in ("director", "plot", "box_office"))
    return gaps.join(e, "movie_id").where(fills).select("movie_id")


def fill_missing(stored: DataFrame, enrichment: DataFrame) -> DataFrame:
    """The movie table after merging later accepted matches.

    Each of director, plot and box office keeps its stored value when it is
    not null and otherwise takes the accepted value. Nothing else changes.
    """
    e = enrichment.select(
        "movie_id",
        F.col("director").alias("_director"),
        F.col("plot").alias("_plot"),
        F.col("box_office").alias("_box_office"),
    )
    return stored.join(e, "movie_id", "left").select(
        "movie_id",
        "title",
        "release_year",
        F.coalesce("director", "_director").alias("director"),
        F.coalesce("plot", "_plot").alias("plot"),
        F.coalesce("box_office", "_box_office").alias("box_office"),
        "decade",
    )


def bridge_rows(genre_tokens: DataFrame, genres: DataFrame) -> DataFrame:
    g = genres.select("genre_id", F.col("genre_name").alias("genre"))
    return genre_tokens.join(g, "genre").select("movie_id", "genre_id").distinct()


def load_movie_genres(genre_tokens: DataFrame, genres: DataFrame, existing: DataFrame) -> DataFrame:
    """New bridge pairs between movies and genre ids."""
    return new_rows(bridge_rows(genre_tokens, genres), existing, ["movie_id", "genre_id"])


def load_ratings(kept_ratings: DataFrame, existing: DataFrame) -> DataFrame:
    """New rating rows, numbered above the stored maximum in source order."""
    key = ["user_id", "movie_id", "rating_ts"]
    fresh = new_rows(kept_ratings.select(*key, "rating", "src_file", "src_line"), existing, key)
    start = max_id(existing, "rating_id")
    ided = assign_sequential_ids(fresh, ["src_file", "src_line"], "rating_id", start)
    return ided.select("rating_id", "user_id", "movie_id", "rating", "rating_ts")

