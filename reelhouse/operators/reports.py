"""Rating analytics over the warehouse tables.

Means are exact: ratings are summed as whole tenths and divided at the end,
then rounded half away from zero (:func:`rounded_mean`). Reports that fan a
rating out to several rows (one per genre, per title) first collapse the
ratings to one ``(sum, count)`` row per movie, so the fan-out join touches
movies, not rating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import strip_ws
from reelhouse.functions.values import mean_double, rounded_mean, tenths
from reelhouse.operators.loading import assign_sequential_ids
from reelhouse.session import dealt, staged


def movie_sums(ratings: DataFrame) -> DataFrame:
    """One row per rated movie: ``n`` rating rows and ``s10``, their sum in tenths."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(tenths(F.col("rating"))).alias("s10")
    )


def _mean_report(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s10").alias("s10")).withColumn(
        "avg_rating", rounded_mean(F.col("s10"), F.col("n"))
    )


def top_rated_movie(movie: DataFrame, rating: DataFrame, k: int = 1) -> DataFrame:
    """The best mean rating by title; movies sharing a title pool their ratings."""
    sums = movie_sums(rating).join(movie.select("movie_id", "title"), "movie_id")
    rep = _mean_report(sums, ["title"])
    return rep.orderBy(F.desc("avg_rating"), F.asc("title")).limit(k).select("title", "avg_rating")


def genre_sums(rating: DataFrame, movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    """Per-movie sums fanned out to each genre of the movie, with its name."""
    return (
        movie_sums(rating)
        .join(movie_genre, "movie_id")
        .join(genre, "genre_id")
    )


def top_genres(rating: DataFrame, movie_genre: DataFrame, genre: DataFrame, k: int = 5) -> DataFrame:
    """The genres with the best mean rating; a rating counts in each genre of its movie."""
    rep = _mean_report(genre_sums(rating, movie_genre, genre), ["genre_name"])
    return rep.orderBy(F.desc("avg_rating"), F.asc("genre_name")).limit(k).select("genre_name", "avg_rating")


def credited(movie: DataFrame) -> DataFrame:
    """Movies with a director credit: null and the empty string are dropped."""
    return movie.where(F.col("director").isNotNull() & (F.col("director") != F.lit("")))


def top_director(movie: DataFrame, k: int = 1) -> DataFrame:
    """The director string credited on the most stored movies, rated or not."""
    counts = credited(movie).groupBy("director").agg(F.count(F.lit(1)).alias("total_movies"))
    return counts.orderBy(F.desc("total_movies"), F.asc("director")).limit(k)


def rating_by_release_year(movie: DataFrame, rating: DataFrame) -> DataFrame:
    years = movie.where(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    rep = _mean_report(movie_sums(rating).join(years, "movie_id"), ["release_year"])
    return rep.orderBy("release_year").select("release_year", "avg_rating")


def movie_rating_stats(rating: DataFrame) -> DataFrame:
    return rating.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("raters"),
        F.sum(tenths(F.col("rating"))).alias("_s10"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating_ts").alias("first_ts"),
        F.max("rating_ts").alias("last_ts"),
    ).select(
        "movie_id",
        "ratings",
        "raters",
        mean_double(F.col("_s10"), F.col("ratings")).alias("avg_rating"),
        "min_rating",
        "max_rating",
        "first_ts",
        "last_ts",
    )


def top_movies_per_genre(
    movie: DataFrame, rating: DataFrame, movie_genre: DataFrame, genre: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` best-rated movies of every genre.

    The filter on ``row_number`` lets Spark cut each genre to ``k`` rows per
    task before the shuffle, so a genre holding most movies stays cheap.
    """
    per_movie = movie_sums(rating).withColumn("avg_rating", rounded_mean(F.col("s10"), F.col("n")))
    g = per_movie.join(movie_genre, "movie_id").join(genre, "genre_id")
    w = Window.partitionBy("genre_name").orderBy(F.desc("avg_rating"), F.desc("n"), F.asc("movie_id"))
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(movie.select("movie_id", "title"), "movie_id").select(
        "genre_name", F.col("rank").cast("int"), "movie_id", "title", "avg_rating", F.col("n").alias("ratings")
    )


def director_mean_rating(movie: DataFrame, rating: DataFrame) -> DataFrame:
    m = credited(movie).select("movie_id", "director")
    j = m.join(movie_sums(rating), "movie_id", "left")
    return j.groupBy("director").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("n").alias("rated_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
        F.sum("s10").alias("_s10"),
    ).select(
        "director",
        "movies",
        "rated_movies",
        "ratings",
        rounded_mean(F.col("_s10"), F.col("ratings")).alias("avg_rating"),
    )


def genre_year_trend(movie: DataFrame, rating: DataFrame, movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    years = movie.where(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    sums = genre_sums(rating, movie_genre, genre).join(years, "movie_id")
    return _mean_report(sums, ["genre_name", "release_year"]).select(
        "genre_name", "release_year", F.col("n").alias("ratings"), "avg_rating"
    )


def rating_by_decade(movie: DataFrame, rating: DataFrame) -> DataFrame:
    dec = movie.where(F.col("decade").isNotNull()).select("movie_id", "decade")
    sums = movie_sums(rating).join(dec, "movie_id")
    return sums.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("n").alias("ratings"), F.sum("s10").alias("_s10")
    ).select("decade", "movies", "ratings", rounded_mean(F.col("_s10"), F.col("ratings")).alias("avg_rating"))


def rating_value_histogram(rating: DataFrame) -> DataFrame:
    return rating.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("users"))


def user_activity(rating: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean, first and last time, movies rated twice or more."""
    pairs = rating.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(tenths(F.col("rating"))).alias("_s10"),
        F.min("rating_ts").alias("_first"),
        F.max("rating_ts").alias("_last"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_n").alias("ratings"),
        F.count(F.lit(1)).alias("movies"),
        F.sum("_s10").alias("_s10"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("rerated"),
    ).select(
        "user_id",
        "ratings",
        "movies",
        mean_double(F.col("_s10"), F.col("ratings")).alias("avg_rating"),
        "first_ts",
        "last_ts",
        "rerated",
    )


def monthly_rating_volume(rating: DataFrame) -> DataFrame:
    """Rows, distinct users, distinct movies and mean per calendar month.

    Each distinct count is its own two-level aggregation rather than one
    aggregate with two distinct columns, which would copy every row once
    per distinct column.
    """
    r = rating.withColumn("month", F.trunc(F.to_date("rating_ts"), "month"))
    totals = r.groupBy("month").agg(F.count(F.lit(1)).alias("ratings"), F.sum(tenths(F.col("rating"))).alias("_s10"))
    users = r.select("month", "user_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("users"))
    movies = r.select("month", "movie_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("movies"))
    return totals.join(users, "month").join(movies, "month").select(
        "month", "ratings", "users", "movies", mean_double(F.col("_s10"), F.col("ratings")).alias("avg_rating")
    )


def late_arrivals(kept_lines: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per UTC landing day: kept lines, lines landing over a day late, largest delay in days."""
    from reelhouse.functions.values import utc_date

    d = kept_lines.select(
        utc_date(F.col("landed_at")).alias("landed_date"),
        (F.unix_seconds(F.col("landed_at")) - F.col("ts")).alias("delay"),
    )
    return d.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_lines"),
        F.floor(F.max("delay") / F.lit(86400)).cast("long").alias("max_delay_days"),
    )


def shared_titles(kept_movies: DataFrame) -> DataFrame:
    return (
        kept_movies.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("movie_ids"),
            F.min("movie_id").alias("min_movie_id"),
            F.max("movie_id").alias("max_movie_id"),
        )
        .where(F.col("movie_ids") >= 2)
    )


def rerated_pairs(rating: DataFrame) -> DataFrame:
    return (
        rating.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min_by("rating", "rating_ts").alias("first_rating"),
            F.max_by("rating", "rating_ts").alias("last_rating"),
            F.min("rating_ts").alias("first_ts"),
            F.max("rating_ts").alias("last_ts"),
        )
        .where(F.col("times") >= 2)
    )


def unrated_movies(movie: DataFrame, rating: DataFrame) -> DataFrame:
    rated = rating.select("movie_id").distinct()  # one row per movie, so a hot movie is not one large partition
    return movie.join(rated, "movie_id", "left_anti").select("movie_id", "title", "release_year")


def genre_cooccurrence(movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of different genres.

    The pairs come from one movie's own genre list, so they are bounded by
    the length of a genre text, not by the data size.
    """
    named = movie_genre.join(genre, "genre_id").select("movie_id", "genre_name")
    a = named.select("movie_id", F.col("genre_name").alias("genre_a"))
    b = named.select("movie_id", F.col("genre_name").alias("genre_b"))
    return (
        a.join(b, "movie_id")
        .where(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def user_genre_profile(rating: DataFrame, movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    j = rating.select("user_id", "movie_id", tenths(F.col("rating")).alias("t")).join(movie_genre, "movie_id")
    agg = dealt(j, "user_id", "genre_id").groupBy("user_id", "genre_id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("t").alias("_s10"))
    return agg.join(genre, "genre_id").select(
        "user_id", "genre_name", "ratings", mean_double(F.col("_s10"), F.col("ratings")).alias("avg_rating")
    )


def most_rated_movies(movie: DataFrame, rating: DataFrame, k: int = 20) -> DataFrame:
    counts = rating.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    total = counts.select(F.sum("ratings")).scalar()
    top = counts.orderBy(F.desc("ratings"), F.asc("movie_id")).limit(k)
    w = Window.orderBy(F.desc("ratings"), F.asc("movie_id"))
    return top.join(movie.select("movie_id", "title"), "movie_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"),
        "movie_id",
        "title",
        "ratings",
        (F.col("ratings") / total).cast("double").alias("share"),
    )


def enriched_movie_report(movie: DataFrame, rating: DataFrame, outcomes: DataFrame, review: DataFrame) -> DataFrame:
    sums = movie_sums(rating)
    return (
        movie.join(outcomes.select("movie_id", "outcome"), "movie_id", "left")
        .join(review.select("movie_id", "suggested_match"), "movie_id", "left")
        .join(sums, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "release_year",
            "director",
            "outcome",
            "suggested_match",
            F.coalesce(F.col("n"), F.lit(0)).alias("ratings"),
            rounded_mean(F.col("s10"), F.col("n")).alias("avg_rating"),
        )
    )


def genre_rating_spread(rating: DataFrame, movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    """Number, mean, sample deviation and quartiles of the ratings in each genre.

    Ratings take few values, so a genre's counts per value give all of these exactly. A
    quartile is the smallest value that 25, 50 or 75 percent of the rows don't exceed.
    """
    per_movie = rating.groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    counts = per_movie.join(movie_genre, "movie_id").join(genre, "genre_id").groupBy("genre_name", "rating").agg(F.sum("n").alias("n"))
    value = tenths(F.col("rating")).cast("decimal(20,0)")
    by_value = Window.partitionBy("genre_name").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("genre_name")
    summed = counts.withColumn("_upto", F.sum("n").over(by_value)).withColumn("_all", F.sum("n").over(every))
    quartile = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("rating")))
    out = summed.groupBy("genre_name").agg(
        F.sum("n").alias("ratings"),
        F.sum(F.col("n") * value).alias("_s"),
        F.sum(F.col("n") * value * value).alias("_q"),
        *[quartile(p).alias(name) for name, p in (("q1", 25), ("median", 50), ("q3", 75))],
    )
    n = F.col("ratings")
    squares = (F.col("_q") * n - F.col("_s") * F.col("_s")).cast("double") / (n * (n - F.lit(1.0)))
    return out.select("genre_name", "ratings", rounded_mean(F.col("_s").cast("long"), n).alias("avg_rating"), F.when(n > 1, F.sqrt(squares) / 10).alias("stddev"), "q1", "median", "q3")


def user_rating_bias(rating: DataFrame) -> DataFrame:
    """Each user's mean offset from the unrounded means of the movies they rated, own ratings included.

    A user's ratings of one movie are summed before they meet the movie's mean. A bias that
    is only a rounding error of the division is 0.
    """
    own = rating.groupBy("user_id", "movie_id").agg(F.count("*").alias("own"), F.sum(tenths(F.col("rating"))).alias("own10"))
    offset = F.col("own10") / 10 - F.col("own") * F.col("s10") / (F.col("n") * F.lit(10.0))
    totals = own.join(movie_sums(rating), "movie_id").groupBy("user_id").agg(F.sum("own").alias("ratings"), F.sum(offset).alias("_offset"))
    bias = F.col("_offset") / F.col("ratings")
    return totals.select("user_id", "ratings", F.when(F.abs(bias) < 1e-9, 0.0).otherwise(bias).alias("bias"))


def box_office_amount(text: Column) -> Column:
    """``$1,234,567`` as a whole number; null for every other text and for more than 15 digits."""
    stripped = strip_ws(text)
    digits = F.regexp_replace(stripped, "[$,]", "")
    return F.when(stripped.rlike("^\\$[0-9,]+$") & F.length(digits).between(1, 15), digits.cast("long"))


def box_office_by_decade(movie: DataFrame) -> DataFrame:
    """Movies, amounts, and total and median box office per decade of ``movie`` (``movie_id``, ``decade``, ``box_office``).

    For the exact median all amounts are numbered in the order of decade and amount, over
    range partitions, so no task has to hold a decade. A decade's middle numbers then give it.
    """
    amounts = staged(movie.where("decade is not null").select("movie_id", "decade", box_office_amount(F.col("box_office")).alias("amount")), "box-office")
    totals = amounts.groupBy("decade").agg(
        F.count("*").alias("movies"), F.count("amount").alias("with_amount"), F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_box_office")
    )
    numbered = staged(assign_sequential_ids(amounts.where("amount is not null"), ["decade", "amount", "movie_id"], "place", 0), "box-office-order")
    bounds = numbered.groupBy("decade").agg(F.min("place").alias("lo"), F.max("place").alias("hi"))
    middle = bounds.select("decade", F.explode(F.array(F.floor(F.expr("(lo + hi) / 2")), F.ceil(F.expr("(lo + hi) / 2")))).alias("place"))
    medians = numbered.join(middle, ["decade", "place"]).groupBy("decade").agg(F.avg("amount").alias("median_box_office"))
    return totals.join(medians, "decade", "left").select("decade", "movies", "with_amount", "total_box_office", "median_box_office")
