"""Bounded-memory summaries of the rating fact.

* Distinct raters per movie: a HyperLogLog sketch per movie, which counts
  small audiences almost exactly.
* Genre medians: ratings take at most 51 values (0.0 to 5.0 in tenths), so
  a histogram per genre gives the median exactly, after collapsing to one
  row per movie and value before the fan-out to genres.
* Heavy hitters: Misra-Gries summaries (Misra and Gries, 1982), merged
  across partitions as in Agarwal et al., "Mergeable Summaries" (PODS
  2012). Each partition keeps at most ``k`` counters; a counter never
  exceeds the true count and falls short of it by at most ``n / (k + 1)``
  over ``n`` rows, so the summed counters err by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import cut

#: Power of two of a sketch's buckets: errors of about 0.8 percent, and almost none for small counts.
HLL_BUCKETS = 14


def approx_distinct_raters(rating: DataFrame, buckets: int = HLL_BUCKETS) -> DataFrame:
    """Estimated distinct users per movie: ``movie_id, raters_est``."""
    sketch = F.hll_sketch_agg("user_id", F.lit(buckets))
    return rating.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).cast("long").alias("raters_est"))


def genre_medians(rating: DataFrame, movie_genre: DataFrame, genre: DataFrame) -> DataFrame:
    """The lower median rating and row count of each genre."""
    per_value = rating.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    hist = per_value.join(movie_genre, "movie_id").groupBy("genre_id", "rating").agg(F.sum("n").alias("n"))
    w_all = Window.partitionBy("genre_id")
    w_cum = w_all.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("_total", F.sum("n").over(w_all)).withColumn("_cum", F.sum("n").over(w_cum))
    middle = F.floor((F.col("_total") + 1) / 2)
    med = h.where((F.col("_cum") >= middle) & (F.col("_cum") - F.col("n") < middle))
    return med.join(genre, "genre_id").select(
        "genre_name", F.col("rating").alias("median_est"), F.col("_total").cast("long").alias("ratings")
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counters = counters.add(pdf["movie_id"].value_counts(), fill_value=0)
            if len(counters) > k:
                cut_at = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut_at
                counters = counters[counters > 0]
        out = pd.DataFrame({"movie_id": counters.index.astype("int64"), "count": counters.values.astype("int64")})
        total = pd.DataFrame({"movie_id": pd.array([None], dtype="Int64"), "count": [rows]})
        yield pd.concat([out.astype({"movie_id": "Int64"}), total], ignore_index=True)

    return summarize


def heavy_hitters(rating: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Movies drawing at least ``share`` of all ratings, in one bounded pass.

    Reports every movie at or above ``share`` and none below
    ``share - slack``; ``ratings_est`` never exceeds the true count and is
    at most ``slack`` of all rows below it.
    """
    # k + 1 > 1 / slack counters keep the error strictly under slack * N.
    k = int(round(1 / slack)) + 1
    summaries = cut(rating.select("movie_id").mapInPandas(_misra_gries(k), "movie_id long, count long"))
    n = summaries.where(F.col("movie_id").isNull()).agg(F.sum("count")).first()[0] or 0
    est = summaries.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.sum("count").alias("ratings_est"))
    return est.where(F.col("ratings_est") >= (share - slack) * n)


# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
