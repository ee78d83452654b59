"""Column expressions over rating values, times and exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_TYPE = "decimal(3,1)"
MEAN_TYPE = "decimal(3,2)"
MIN_RATING = 0
MAX_RATING = 5


def rounded_rating(r: Column) -> Column:
    """The rating rounded to one place, halves away from zero, unbounded.

    Spark casts a double to a decimal through its shortest decimal text, so
    5.05 rounds to 5.1 and 4.25 to 4.3. NaN, infinities and values too big
    for 38 digits give null.
    """
    return r.try_cast("decimal(38,1)")


def rating_in_range(r: Column) -> Column:
    d = rounded_rating(r)
    return d.isNotNull() & (d >= MIN_RATING) & (d <= MAX_RATING)


def to_rating(r: Column) -> Column:
    """The stored rating type, decimal(3,1); null when it does not fit."""
    return rounded_rating(r).try_cast(RATING_TYPE)


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """Epoch seconds to a zoneless UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def username(user_id: Column) -> Column:
    return F.concat(F.lit("User_"), user_id.cast("string"))


def tenths(rating: Column) -> Column:
    """A decimal(3,1) rating as a whole number of tenths, for exact sums."""
    return (rating * 10).cast("long")


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of non-negative longs, exactly."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_mean(sum_tenths: Column, n: Column) -> Column:
    """Exact mean of ratings rounded to two places, halves away from zero.

    With ``S`` the sum of ratings in tenths over ``n`` rows the mean is
    ``S / (10 n)``; in hundredths, rounded half up, that is
    ``floor((20 S + n) / (2 n))``. Ratings are never negative.
    """
    hundredths = floor_div(sum_tenths * 20 + n, n * 2)
    return F.when(n > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(MEAN_TYPE))


def mean_double(sum_tenths: Column, n: Column) -> Column:
    """Exact mean of ratings as a double."""
    return F.when(n > 0, sum_tenths / (n * F.lit(10.0)))
