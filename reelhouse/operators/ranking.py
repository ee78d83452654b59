"""A ranking of movies that allows for harsh and generous raters and for few ratings.

A rating is taken as the mean of all ratings plus the user's bias plus the movie's offset.
Biases and offsets are those with the least sum of squared errors, where each also costs its
own square times ``pull``, so a movie with few ratings stays near the mean. Given the
offsets, each bias follows at once, which leaves one linear equation per movie. Conjugate
gradients solve them: a step sends one number per movie to its raters and back, as two joins
and two sums over the rated pairs.

In each equation the movie's own factor exceeds the sum of all others by ``slack``, which is
at least ``pull``. So no offset is further from the solution than the largest residual
divided by its slack, and the steps end when that is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.values import tenths
from reelhouse.operators.loading import assign_sequential_ids
from reelhouse.session import staged

PULL = 10.0
#: Largest error of an offset, in stars.
TOLERANCE = 1e-6
MAX_STEPS = 500


def _through_users(pairs: DataFrame, pull: float, steps: DataFrame | None = None, **amounts: Column) -> DataFrame:
    """Each amount summed per user, divided by the user's ratings plus ``pull``, and summed over each movie's ratings.

    Amounts may use the columns of ``steps``, a row per movie. Users and movies have one row
    each, so tasks hash them and stream the pairs, which need no sorting then.
    """
    given = pairs if steps is None else pairs.join(steps.hint("shuffle_hash"), "movie_id")
    users = given.groupBy("user_id").agg(*[(F.sum(a) / (F.sum("n") + pull)).alias(name) for name, a in amounts.items()])
    back = pairs.select("user_id", "movie_id", "n").join(users.hint("shuffle_hash"), "user_id").groupBy("movie_id")
    return back.agg(*[F.sum(F.col("n") * F.col(name)).alias(name) for name in amounts])


def movie_offsets(rating: DataFrame, pull: float = PULL, tolerance: float = TOLERANCE) -> DataFrame:
    """``movie_id``, ``ratings``, and ``quality``: the mean of all ratings plus the movie's offset."""
    pairs = staged(rating.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum(tenths(F.col("rating"))).alias("s10")), "rated-pairs")
    n, s10 = pairs.agg(F.sum("n"), F.sum("s10")).first()
    mean = s10 / (10.0 * n) if n else 0.0

    above = F.col("s10") / 10 - F.col("n") * F.lit(mean)
    own = pairs.groupBy("movie_id").agg(F.sum("n").alias("ratings"), F.sum(above).alias("above"))
    shared = _through_users(pairs, pull, shared_above=above, shared_n=F.col("n"))
    state = own.join(shared, "movie_id").select(
        "movie_id",
        "ratings",
        (F.col("ratings") + pull).alias("factor"),
        (F.col("ratings") + pull - F.col("shared_n")).alias("slack"),
        F.lit(0.0).alias("offset"),
        (F.col("above") - F.col("shared_above")).alias("residual"),
    )
    state = staged(state.withColumn("step", F.col("residual") / F.col("factor")), "movie-offsets")

    weight, worst = F.sum(F.col("residual") * F.col("residual") / F.col("factor")), F.max(F.abs("residual") / F.col("slack"))
    before, error = state.agg(weight, worst).first()
    steps = 0
    while error is not None and error > tolerance:
        if steps == MAX_STEPS:
            raise RuntimeError(f"movie offsets are still {error} off after {steps} steps")
        back = _through_users(pairs, pull, state.select("movie_id", "step"), back=F.col("n") * F.col("step"))
        turned = state.join(back, "movie_id").withColumn("turned", F.col("factor") * F.col("step") - F.col("back")).drop("back")
        turned = staged(turned, "movie-offsets")
        length = before / turned.agg(F.sum(F.col("step") * F.col("turned"))).first()[0]
        moved = turned.withColumns({"offset": F.col("offset") + F.col("step") * length, "residual": F.col("residual") - F.col("turned") * length})
        after, error = moved.agg(weight, worst).first()
        state = moved.withColumn("step", F.col("residual") / F.col("factor") + F.col("step") * (after / before)).drop("turned")
        before, steps = after, steps + 1
    return state.select("movie_id", "ratings", (F.col("offset") + F.lit(mean)).alias("quality"))


def fair_ranking(rating: DataFrame) -> DataFrame:
    """All rated movies by ``quality``, best first; equal ones by id. Without ratings the result is empty.

    Quality is rounded to nine places, so that the order of sums doesn't part equal movies.
    """
    rated = movie_offsets(rating).withColumn("quality", F.round("quality", 9)).withColumn("_down", -F.col("quality"))
    return assign_sequential_ids(rated, ["_down", "movie_id"], "rank", 0).select("movie_id", "ratings", "quality", "rank")
