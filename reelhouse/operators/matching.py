"""Three-tier matching of movies against the title catalog, and enrichment.

Tier one looks a movie up by title and year, tier two by title alone
(ignoring case, light punctuation and word order), tier three searches for
similar titles to catch typos. A movie leaves the cascade at the first tier
that answers, so each tier only sees what the one before left over (anti
joins). Tier-one and tier-two hits are accepted and enrich the movie; a
tier-two hit with another normalised title and every tier-three suggestion
go to a review queue and are never applied automatically.

Every lookup is a join against the catalog aggregated to one row per lookup
key first, so a popular title on the movie side meets a single catalog row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.similarity import title_ratio
from reelhouse.functions.text import normalize_title, sorted_words, title_grams
from reelhouse.operators.setsim import most_similar_pairs, self_similar_pairs
from reelhouse.session import cut

SEARCH_MIN_JACCARD = Fraction(1, 2)
SEARCH_LIMIT = 10
DUPLICATE_MIN_JACCARD = Fraction(4, 5)

ACCEPTED = ("exact", "title")
REVIEWED = ("review_title", "review_search")
# What a person's decision makes of a reviewed movie.
SUGGESTION_ACCEPTED, SUGGESTION_REJECTED = "accepted", "rejected"
# Lookups each outcome costs: the number of tiers it tried.
OUTCOME_COST = {"exact": 1, "title": 2, "review_title": 2, "review_search": 3, "unmatched": 3}


def normalized_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select("catalog_id", normalize_title(F.col("title")).alias("norm_title"))


def catalog_duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Normalised titles held by two or more catalog records."""
    c = catalog.select("catalog_id", "year", normalize_title(F.col("title")).alias("norm_title"))
    return (
        c.groupBy("norm_title")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("catalog_id").alias("min_catalog_id"),
            F.countDistinct("year").alias("years"),
        )
        .where(F.col("records") >= 2)
    )


# -- tier one ---------------------------------------------------------------

def lookup_exact(movie_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """At most one catalog record per movie by lower-cased title and year text.

    A null lookup year places no condition on the year. The smallest
    matching catalog id wins.
    """
    c = catalog.select("catalog_id", F.lower("title").alias("lt"), "year")
    by_title_year = c.groupBy("lt", "year").agg(F.min("catalog_id").alias("catalog_id"))
    by_title = c.groupBy("lt").agg(F.min("catalog_id").alias("catalog_id"))
    m = movie_keys.select("movie_id", F.lower("q_title").alias("lt"), F.col("q_year").alias("year"))
    dated = m.where(F.col("year").isNotNull()).join(by_title_year, ["lt", "year"])
    undated = m.where(F.col("year").isNull()).join(by_title, "lt")
    return dated.select("movie_id", "catalog_id").unionByName(undated.select("movie_id", "catalog_id"))


# -- tier two ---------------------------------------------------------------

def lookup_title(movie_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """At most one record per movie whose normalised words equal the movie's.

    Records with the same normalised title are preferred, then the smallest
    catalog id. Returns ``movie_id, catalog_id, same_title``.
    """
    c = catalog.select("catalog_id", normalize_title(F.col("title")).alias("norm"))
    c = c.withColumn("words", sorted_words(F.col("norm")))
    by_words = c.groupBy("words").agg(F.min("catalog_id").alias("_any"))
    by_norm = c.groupBy("norm").agg(F.min("catalog_id").alias("_same"))
    m = movie_keys.select("movie_id", normalize_title(F.col("q_title")).alias("norm"))
    m = m.withColumn("words", sorted_words(F.col("norm")))
    j = m.join(by_words, "words").join(by_norm, "norm", "left")
    return j.select(
        "movie_id",
        F.coalesce("_same", "_any").alias("catalog_id"),
        F.col("_same").isNotNull().alias("same_title"),
    )


# -- tier three -------------------------------------------------------------

def search_titles(
    movie_keys: DataFrame,
    catalog: DataFrame,
    min_jaccard: Fraction = SEARCH_MIN_JACCARD,
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Up to ``limit`` similar catalog titles per movie, best first.

    Similarity is the Jaccard index of the character-trigram sets of the
    normalised titles. The search compares distinct normalised titles of both
    sides. A catalog title goes by the smallest id of its records, which settles
    ties. Records of one title are equally similar, so the first ``limit`` of them
    are all that a result can hold.
    """
    m = movie_keys.select("movie_id", normalize_title(F.col("q_title")).alias("norm"))
    queries = m.select("norm").distinct().withColumn("grams", title_grams(F.col("norm")))
    c = catalog.select("catalog_id", "title", "year", normalize_title(F.col("title")).alias("_n"))
    titles = c.groupBy("_n").agg(F.min("catalog_id").alias("_first")).select("_first", title_grams(F.col("_n")).alias("grams"))
    pairs = most_similar_pairs(queries, titles, min_jaccard, limit, "norm", "_first", ties=False)
    same = Window.partitionBy("_n").orderBy("catalog_id")
    records = c.withColumns({"_k": F.row_number().over(same), "_first": F.min("catalog_id").over(same)}).where(F.col("_k") <= limit)
    w = Window.partitionBy("norm").orderBy(F.desc("jaccard"), F.asc("catalog_id"))
    top = pairs.join(records, "_first").withColumn("pos", (F.row_number().over(w) - 1).cast("int")).where(F.col("pos") < limit)
    return m.join(top, "norm").select("movie_id", "pos", "catalog_id", "title", "year", "jaccard")


def score_candidates(candidates: DataFrame, movie_keys: DataFrame) -> DataFrame:
    """Score each search candidate title against the movie's lookup title, case kept."""
    j = candidates.join(movie_keys.select("movie_id", "q_title"), "movie_id")
    return j.withColumn("score", title_ratio(F.col("q_title"), F.col("title")))


# -- the cascade ------------------------------------------------------------

def match_cascade(movie_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exactly one outcome per movie: ``movie_id, outcome, catalog_id, score``."""
    keys = cut(movie_keys.select("movie_id", "q_title", "q_year"))
    # A pruned scan is cheaper to read again than a checkpointed copy, so the catalog is not cut.
    catalog = catalog.select("catalog_id", "title", "year")
    exact = cut(lookup_exact(keys, catalog))
    rest1 = keys.join(exact.select("movie_id"), "movie_id", "left_anti")
    titled = cut(lookup_title(rest1, catalog))
    rest2 = cut(rest1.join(titled.select("movie_id"), "movie_id", "left_anti"))

    titles = catalog.select("catalog_id", F.col("title").alias("_ct"))
    tier2 = (
        titled.join(rest1.select("movie_id", "q_title"), "movie_id")
        .join(titles, "catalog_id")
        .select(
            "movie_id",
            F.when(F.col("same_title"), F.lit("title")).otherwise(F.lit("review_title")).alias("outcome"),
            "catalog_id",
            F.when(~F.col("same_title"), title_ratio(F.lower("q_title"), F.lower("_ct"))).alias("score"),
        )
    )

    scored = cut(score_candidates(search_titles(rest2, catalog), rest2))
    best = scored.groupBy("movie_id").agg(
        F.max_by(F.struct("catalog_id", "score"), F.struct("score", -F.col("pos"))).alias("_b")
    )
    tier3 = best.select("movie_id", F.lit("review_search").alias("outcome"), "_b.catalog_id", "_b.score")
    unmatched = rest2.join(best.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id",
        F.lit("unmatched").alias("outcome"),
        F.lit(None).cast("bigint").alias("catalog_id"),
        F.lit(None).cast("double").alias("score"),
    )
    tier1 = exact.select(
        "movie_id", F.lit("exact").alias("outcome"), "catalog_id", F.lit(None).cast("double").alias("score")
    )
    return tier1.unionByName(tier2).unionByName(tier3).unionByName(unmatched)


def outcome_cost(outcome_col: str = "outcome"):
    expr = F.lit(None).cast("int")
    for name, cost in OUTCOME_COST.items():
        expr = F.when(F.col(outcome_col) == name, F.lit(cost)).otherwise(expr)
    return expr


def review_queue(outcomes: DataFrame, movie_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """One suggestion per doubtful movie, with the catalog record's own year."""
    return (
        outcomes.where(F.col("outcome").isin(*REVIEWED))
        .join(movie_keys.select("movie_id", F.col("q_title").alias("csv_title")), "movie_id")
        .join(catalog.select("catalog_id", F.col("title").alias("suggested_match"), "year"), "catalog_id")
        .select("movie_id", "csv_title", "suggested_match", "year", "score", "outcome")
    )


def apply_enrichment(movie_keys: DataFrame, outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every movie with its outcome and, when accepted, the catalog attributes verbatim."""
    attrs = catalog.select("catalog_id", "director", "plot", "box_office")
    accepted = outcomes.where(F.col("outcome").isin(*ACCEPTED)).join(attrs, "catalog_id").select(
        "movie_id", "director", "plot", "box_office"
    )
    return (
        movie_keys.select("movie_id")
        .join(outcomes.select("movie_id", "outcome"), "movie_id", "left")
        .join(accepted, "movie_id", "left")
        .select("movie_id", "outcome", "director", "plot", "box_office")
    )


def catalog_similar_pairs(catalog: DataFrame, min_jaccard: Fraction = DUPLICATE_MIN_JACCARD) -> DataFrame:
    """Pairs of catalog records with nearly identical normalised titles."""
    records = catalog.select("catalog_id", title_grams(normalize_title(F.col("title"))).alias("grams"))
    return self_similar_pairs(records, "catalog_id", min_jaccard)
