"""Validation, quarantine and first-wins deduplication of landed lines.

Source order is ``src_file`` in binary string order, then ``src_line``.
Equal ``(src_file, src_line)`` pairs are copies of one landed line, so a
line landed twice is reported and kept once.

Deduplication is a grouped ``min`` over a struct that leads with the source
order. Unlike a window, the aggregate combines map-side, so even a key that
holds a large share of all lines shrinks to one row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_blank
from reelhouse.functions.values import epoch_to_timestamp_ntz, rating_in_range, to_rating
from reelhouse.session import dealt

MAX_TITLE_CHARS = 300


def _violations(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """One row per distinct line and broken rule, in one pass."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (
        df.select(*keep, F.explode(reasons).alias("reason"))
        .dropDuplicates(["src_file", "src_line", "reason"])
    )


def _any_broken(rules: list[tuple[str, Column]]) -> Column:
    out = F.lit(False)
    for _, cond in rules:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def first_per_key(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Keep the first row per key in source order, with its payload columns."""
    first = F.min(F.struct("src_file", "src_line", *payload))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


# -- movies -----------------------------------------------------------------

def movie_rules() -> list[tuple[str, Column]]:
    title = F.col("title")
    return [
        ("missing_id", F.col("movie_id").isNull()),
        ("missing_title", title.isNull()),
        ("blank_title", title.isNotNull() & is_blank(title)),
        ("title_too_long", F.length(title) > MAX_TITLE_CHARS),
    ]


def quarantine_movies(movies: DataFrame) -> DataFrame:
    """Every invalid landed movie line with each rule it breaks."""
    return _violations(movies, movie_rules(), ["src_file", "src_line", "movie_id", "title"])


def valid_movie_lines(movies: DataFrame) -> DataFrame:
    return movies.where(~_any_broken(movie_rules()))


def clean_movies(movies: DataFrame) -> DataFrame:
    """The first valid landed line per movie id; later lines are ignored."""
    return first_per_key(valid_movie_lines(movies), ["movie_id"], ["title", "genres"]).select(
        "movie_id", "title", "genres", "src_file", "src_line"
    )


def ignored_movie_updates(movies: DataFrame, kept: DataFrame) -> DataFrame:
    """Valid lines that repeat a kept id with another title or genres."""
    k = kept.select(
        "movie_id",
        F.col("title").alias("kept_title"),
        F.col("genres").alias("kept_genres"),
        F.col("src_file").alias("kept_file"),
        F.col("src_line").alias("kept_line"),
    )
    v = valid_movie_lines(movies).dropDuplicates(["src_file", "src_line"])
    j = v.join(k, "movie_id")
    differs = ~F.col("title").eqNullSafe(F.col("kept_title")) | ~F.col("genres").eqNullSafe(F.col("kept_genres"))
    not_kept = (F.col("src_file") != F.col("kept_file")) | (F.col("src_line") != F.col("kept_line"))
    return j.where(not_kept & differs).select(
        "movie_id",
        "src_file",
        "src_line",
        "kept_title",
        F.col("title").alias("ignored_title"),
        F.col("genres").alias("ignored_genres"),
    )


# -- ratings ----------------------------------------------------------------

def _with_known_movie(ratings: DataFrame, kept_movies: DataFrame) -> DataFrame:
    known = kept_movies.select("movie_id", F.lit(True).alias("_known"))
    return ratings.join(known, "movie_id", "left")


def rating_rules(require_ts: bool = True) -> list[tuple[str, Column]]:
    r = F.col("rating")
    rules = [
        ("missing_user", F.col("user_id").isNull()),
        ("missing_movie", F.col("movie_id").isNull()),
    ]
    if require_ts:
        rules.append(("missing_ts", F.col("ts").isNull()))
    rules += [
        ("missing_rating", r.isNull()),
        ("nan_rating", r.isNotNull() & F.isnan(r)),
        ("rating_out_of_range", r.isNotNull() & ~F.isnan(r) & ~rating_in_range(r)),
        ("unknown_movie", F.col("movie_id").isNotNull() & F.col("_known").isNull()),
    ]
    return rules


def quarantine_ratings(ratings: DataFrame, kept_movies: DataFrame, require_ts: bool = True) -> DataFrame:
    """Every invalid landed rating line with each rule it breaks."""
    flagged = _with_known_movie(ratings, kept_movies)
    return _violations(
        flagged, rating_rules(require_ts), ["src_file", "src_line", "user_id", "movie_id", "rating"]
    )


def valid_rating_lines(ratings: DataFrame, kept_movies: DataFrame, require_ts: bool = True) -> DataFrame:
    """Valid lines with the stored rating value and the zoneless rating time."""
    flagged = _with_known_movie(ratings, kept_movies)
    out = flagged.where(~_any_broken(rating_rules(require_ts))).withColumn(
        "rating_value", to_rating(F.col("rating"))
    )
    if "ts" in ratings.columns:
        out = out.withColumn("rating_ts", epoch_to_timestamp_ntz(F.col("ts")))
    return out


def clean_ratings(ratings: DataFrame, kept_movies: DataFrame) -> DataFrame:
    """The first valid line per (user, movie, second), with ``ts`` and ``landed_at``.

    Lines are deduplicated on the whole key before their movie is looked up. A key's lines
    share one movie, so the result is the same, but a movie with very many ratings is
    spread over all tasks.
    """
    rules = [r for r in rating_rules() if r[0] != "unknown_movie"]
    valid = (
        ratings.where(~_any_broken(rules))
        .withColumn("rating_value", to_rating(F.col("rating")))
        .withColumn("rating_ts", epoch_to_timestamp_ntz(F.col("ts")))
    )
    first = first_per_key(valid, ["user_id", "movie_id", "rating_ts"], ["rating_value", "ts", "landed_at"])
    return first.join(kept_movies.select("movie_id"), "movie_id", "left_semi").select(
        "user_id",
        "movie_id",
        F.col("rating_value").alias("rating"),
        "rating_ts",
        "src_file",
        "src_line",
        "ts",
        "landed_at",
    )


def ratings_awaiting_movie(ratings: DataFrame, kept_movies: DataFrame) -> DataFrame:
    """Whole landed lines with no other fault than an unknown movie, each once."""
    rules = [r for r in rating_rules() if r[0] != "unknown_movie"]
    waiting = ratings.where(~_any_broken(rules)).join(kept_movies.select("movie_id"), "movie_id", "left_anti")
    return waiting.dropDuplicates(["src_file", "src_line"]).select(ratings.columns)


def ignored_rating_corrections(ratings: DataFrame, kept_movies: DataFrame, kept: DataFrame) -> DataFrame:
    """Valid lines repeating a kept (user, movie, second) with another value."""
    k = kept.select(
        "user_id",
        "movie_id",
        "rating_ts",
        F.col("rating").alias("kept_rating"),
        F.col("src_file").alias("kept_file"),
        F.col("src_line").alias("kept_line"),
    )
    v = valid_rating_lines(ratings, kept_movies).dropDuplicates(["src_file", "src_line"])
    j = v.join(k, ["user_id", "movie_id", "rating_ts"])
    not_kept = (F.col("src_file") != F.col("kept_file")) | (F.col("src_line") != F.col("kept_line"))
    return j.where(not_kept & (F.col("rating_value") != F.col("kept_rating"))).select(
        "user_id",
        "movie_id",
        "rating_ts",
        "src_file",
        "src_line",
        "kept_rating",
        F.col("rating_value").alias("ignored_rating"),
    )



def _per_file(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """The fate of all lines per file from ``lines`` (``src_file``, ``landed``, ``lines``, ``valid``) and the kept lines."""
    held = kept.groupBy("src_file").agg(F.count("*").alias("kept"))
    totals = lines.groupBy("src_file").agg(*[F.sum(c).alias(c) for c in ("landed", "lines", "valid")])
    kept_lines = F.coalesce("kept", F.lit(0))
    return totals.join(held, "src_file", "left").select(
        "src_file",
        "landed",
        (F.col("landed") - F.col("lines")).alias("copies"),
        (F.col("lines") - F.col("valid")).alias("quarantined"),
        (F.col("valid") - kept_lines).alias("ignored"),
        kept_lines.alias("kept"),
    )


def movie_line_fates(movies: DataFrame, kept: DataFrame) -> DataFrame:
    """``landed`` lines per file, and how many are copies, quarantined, ignored or kept; each line is one of these."""
    ok = (~_any_broken(movie_rules())).cast("int")
    lines = movies.groupBy("src_file", "src_line").agg(F.count("*").alias("landed"), F.max(ok).alias("valid"))
    return _per_file(lines.withColumn("lines", F.lit(1)), kept)


def rating_line_fates(ratings: DataFrame, kept_movies: DataFrame, kept: DataFrame) -> DataFrame:
    """The same for rating lines. Lines are summed by file and movie before their movie is looked up."""
    ok = (~_any_broken([r for r in rating_rules() if r[0] != "unknown_movie"])).cast("int")
    landed = dealt(ratings.select("src_file", "src_line", "movie_id", ok.alias("valid")), "src_file", "src_line")
    lines = landed.groupBy("src_file", "src_line").agg(F.count("*").alias("landed"), F.max("valid").alias("valid"), F.max("movie_id").alias("movie_id"))
    summed = lines.groupBy("src_file", "movie_id").agg(F.sum("landed").alias("landed"), F.count("*").alias("lines"), F.sum("valid").alias("valid"))
    return _per_file(_with_known_movie(summed, kept_movies).withColumn("valid", F.when(F.col("_known"), F.col("valid")).otherwise(0)), kept)


def stamp_load_time(ratings: DataFrame, now) -> DataFrame:
    """Give lines landed without a time column the load time as rating time.

    Only a missing column is filled; when the column is present, a null time
    stays null and the line stays invalid.
    """
    if "ts" in ratings.columns:
        return ratings
    return ratings.withColumn("rating_ts", F.lit(now).cast("timestamp_ntz"))


def clean_ratings_at(ratings: DataFrame, kept_movies: DataFrame, now) -> DataFrame:
    """Kept ratings of lines landed without a time column, stamped with ``now``.

    The conflict key then leaves the first valid line per user and movie. As in
    :func:`clean_ratings`, the movie is looked up after that.
    """
    has_ts = "ts" in ratings.columns
    rules = [r for r in rating_rules(require_ts=has_ts) if r[0] != "unknown_movie"]
    valid = ratings.where(~_any_broken(rules)).withColumn("rating_value", to_rating(F.col("rating")))
    valid = valid.withColumn("rating_ts", epoch_to_timestamp_ntz(F.col("ts"))) if has_ts else stamp_load_time(valid, now)
    first = first_per_key(valid, ["user_id", "movie_id", "rating_ts"], ["rating_value"])
    known = first.join(kept_movies.select("movie_id"), "movie_id", "left_semi")
    return known.select("user_id", "movie_id", F.col("rating_value").alias("rating"), "rating_ts", "src_file", "src_line")
