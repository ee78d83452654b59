"""Jobs that match kept movies to the title catalog and publish the review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import matching, reports
from reelhouse.operators.transform import with_release_year
from reelhouse.plans.context import Run
from reelhouse.plans.sql_common import KEPT_MOVIES, MOVIE_ROWS, strip, with_ctes
from reelhouse.session import new_run_dir, staged
from reelhouse.sources.review_export import REVIEW_KEYS, read_review, write_review
from reelhouse.sources.warehouse import Warehouse


def normalize_catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    """The normalised title of each catalog record, used by title-only matching."""
    return matching.normalized_catalog(Run(spark, root).catalog)


def catalog_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Normalised titles shared by several catalog records."""
    return matching.catalog_duplicate_titles(Run(spark, root).catalog)


def lookup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Tier one: the catalog record of each kept movie by title and year."""
    run = Run(spark, root)
    return matching.lookup_exact(run.movie_keys, run.catalog)


def lookup_title(spark: SparkSession, root: str) -> DataFrame:
    """Tier two: the catalog record of each kept movie by title alone."""
    run = Run(spark, root)
    return matching.lookup_title(run.movie_keys, run.catalog)


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    """Tier three: up to ten similar catalog titles per kept movie."""
    run = Run(spark, root)
    return matching.search_titles(run.movie_keys, run.catalog)


def title_similarity(spark: SparkSession, root: str) -> DataFrame:
    """The review score of every tier-three candidate."""
    run = Run(spark, root)
    cands = matching.search_titles(run.movie_keys, run.catalog)
    return matching.score_candidates(cands, run.movie_keys).select("movie_id", "pos", "score")


def store_match_state(spark: SparkSession, outcomes: DataFrame, label: str) -> DataFrame:
    """Write outcomes as the match state of a fresh warehouse and read them back."""
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.append("match_state", outcomes.withColumn("run", F.lit(1)))
    return wh.read("match_state").drop("run")


def match_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Every kept movie through the three tiers to one outcome, stored as match state."""
    return store_match_state(spark, Run(spark, root).outcomes, "match-state")


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Doubtful matches for a person to check, also exported as JSON lines."""
    run = Run(spark, root)
    out = new_run_dir(spark, "review-queue")
    queue = run.review
    queue.write.parquet(f"{out}/review_queue")
    stored = spark.read.parquet(f"{out}/review_queue")
    write_review(stored, f"{out}/review_json")
    return stored


def review_queue_export(spark: SparkSession, root: str) -> DataFrame:
    """The review queue as this run's JSON lines hold it; an empty queue writes no files."""
    queue = staged(Run(spark, root).review, "review-queue")
    if queue.isEmpty():
        return queue.select(*REVIEW_KEYS.values())
    path = f"{new_run_dir(spark, 'review-export')}/review_json"
    write_review(queue, path)
    return read_review(spark, path)


def apply_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Accepted catalog attributes attached to every kept movie."""
    return Run(spark, root).enrichment


def match_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept movies per match outcome."""
    return Run(spark, root).outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("movies"))


def match_outcome_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Match outcomes per release decade."""
    run = Run(spark, root)
    dec = with_release_year(run.kept_movies).select("movie_id", "decade")
    return (
        run.outcomes.join(dec, "movie_id")
        .groupBy("decade", "outcome")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def box_office_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Total and median box office of the enriched movies of each release decade."""
    run = Run(spark, root)
    accepted = run.enrichment.where(F.col("outcome").isin(*matching.ACCEPTED)).select("movie_id", "box_office")
    return reports.box_office_by_decade(with_release_year(run.kept_movies).select("movie_id", "decade").join(accepted, "movie_id"))


def catalog_similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records whose normalised titles are nearly identical."""
    return matching.catalog_similar_pairs(Run(spark, root).catalog)


# -- reference SQL (DuckDB) ---------------------------------------------------

def normalized(expr: str) -> str:
    return strip(f"translate(lower({expr}), ','':-.', '')")


_CATALOG = f"""
catalog AS (
  SELECT catalog_id, title, year, {normalized('title')} AS norm_title FROM title_catalog
)"""

NORMALIZE_CATALOG_TITLES_SQL = with_ctes(_CATALOG, body="SELECT catalog_id, norm_title FROM catalog")

CATALOG_DUPLICATE_TITLES_SQL = with_ctes(
    _CATALOG,
    body="""
SELECT norm_title, count(*) AS records, min(catalog_id) AS min_catalog_id, count(DISTINCT year) AS years
FROM catalog GROUP BY norm_title HAVING count(*) >= 2""",
)

LOOKUP_EXACT_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    body="""
SELECT k.movie_id, min(c.catalog_id) AS catalog_id
FROM movie_keys k JOIN title_catalog c
  ON lower(c.title) = lower(k.q_title) AND (k.q_year IS NULL OR c.year = k.q_year)
GROUP BY k.movie_id""",
)

_WORDS = f"""
movie_norm AS (
  SELECT movie_id, {normalized('q_title')} AS norm FROM movie_keys
),
movie_words AS (
  SELECT movie_id, norm, list_sort(regexp_split_to_array(norm, ' +')) AS words FROM movie_norm
),
catalog_words AS (
  SELECT catalog_id, norm_title AS norm, list_sort(regexp_split_to_array(norm_title, ' +')) AS words FROM catalog
)"""

LOOKUP_TITLE_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _WORDS,
    body="""
SELECT m.movie_id,
       arg_min(c.catalog_id, [CASE WHEN c.norm = m.norm THEN 0 ELSE 1 END, c.catalog_id]) AS catalog_id,
       bool_or(c.norm = m.norm) AS same_title
FROM movie_words m JOIN catalog_words c ON m.words = c.words
GROUP BY m.movie_id""",
)

# Brute force over every movie and catalog pair: fine for a test oracle.
_GRAMS = f"""
movie_grams AS (
  SELECT movie_id,
         CASE WHEN length(norm) >= 3 THEN list_distinct([substring(norm, i, 3) FOR i IN range(1, length(norm) - 1)])
              WHEN length(norm) > 0 THEN [norm] ELSE [] END AS grams
  FROM (SELECT movie_id, {normalized('q_title')} AS norm FROM movie_keys)
),
catalog_grams AS (
  SELECT catalog_id, title, year,
         CASE WHEN length(norm_title) >= 3
              THEN list_distinct([substring(norm_title, i, 3) FOR i IN range(1, length(norm_title) - 1)])
              WHEN length(norm_title) > 0 THEN [norm_title] ELSE [] END AS grams
  FROM catalog
),
scored_pairs AS (
  SELECT m.movie_id, c.catalog_id, c.title, c.year,
         len(list_intersect(m.grams, c.grams)) AS i,
         len(m.grams) + len(c.grams) - len(list_intersect(m.grams, c.grams)) AS u
  FROM movie_grams m, catalog_grams c
  WHERE len(m.grams) > 0 AND len(c.grams) > 0
),
search AS (
  SELECT * FROM (
    SELECT movie_id, catalog_id, title, year, i / u AS jaccard,
           CAST(row_number() OVER (PARTITION BY movie_id ORDER BY i / u DESC, catalog_id) - 1 AS INTEGER) AS pos
    FROM scored_pairs WHERE 2 * i >= u)
  WHERE pos < 10
)"""

SEARCH_TITLES_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _GRAMS,
    body="SELECT movie_id, pos, catalog_id, title, year, jaccard FROM search",
)

_OUTCOMES = """
exact AS (
  SELECT k.movie_id FROM movie_keys k JOIN title_catalog c
    ON lower(c.title) = lower(k.q_title) AND (k.q_year IS NULL OR c.year = k.q_year)
  GROUP BY k.movie_id
),
titled AS (
  SELECT m.movie_id, bool_or(c.norm = m.norm) AS same_title
  FROM movie_words m JOIN catalog_words c ON m.words = c.words
  WHERE m.movie_id NOT IN (SELECT movie_id FROM exact)
  GROUP BY m.movie_id
),
outcome AS (
  SELECT k.movie_id,
         CASE WHEN k.movie_id IN (SELECT movie_id FROM exact) THEN 'exact'
              WHEN t.movie_id IS NOT NULL AND t.same_title THEN 'title'
              WHEN t.movie_id IS NOT NULL THEN 'review_title'
              WHEN k.movie_id IN (SELECT movie_id FROM search) THEN 'review_search'
              ELSE 'unmatched' END AS outcome
  FROM movie_keys k LEFT JOIN titled t ON k.movie_id = t.movie_id
)"""

MATCH_OUTCOME_COUNTS_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _WORDS,
    _GRAMS,
    _OUTCOMES,
    body="SELECT outcome, count(*) AS movies FROM outcome GROUP BY outcome",
)

MATCH_OUTCOME_BY_DECADE_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _WORDS,
    _GRAMS,
    _OUTCOMES,
    body="""
SELECT p.decade, o.outcome, count(*) AS movies
FROM outcome o JOIN movie_plain p ON o.movie_id = p.movie_id GROUP BY p.decade, o.outcome""",
)

CATALOG_SIMILAR_PAIRS_SQL = with_ctes(
    _CATALOG,
    """
catalog_grams AS (
  SELECT catalog_id,
         CASE WHEN length(norm_title) >= 3
              THEN list_distinct([substring(norm_title, i, 3) FOR i IN range(1, length(norm_title) - 1)])
              WHEN length(norm_title) > 0 THEN [norm_title] ELSE [] END AS grams
  FROM catalog
)""",
    body="""
SELECT catalog_id_a, catalog_id_b, i / u AS jaccard FROM (
  SELECT a.catalog_id AS catalog_id_a, b.catalog_id AS catalog_id_b,
         len(list_intersect(a.grams, b.grams)) AS i,
         len(a.grams) + len(b.grams) - len(list_intersect(a.grams, b.grams)) AS u
  FROM catalog_grams a JOIN catalog_grams b ON a.catalog_id < b.catalog_id
  WHERE len(a.grams) > 0 AND len(b.grams) > 0)
WHERE 5 * i >= 4 * u""",
)

# Accepted catalog record per movie: the tier-one hit, else a tier-two hit
# whose normalised title equals the movie's.
_ACCEPTED = """
exact_hit AS (
  SELECT k.movie_id, min(c.catalog_id) AS catalog_id FROM movie_keys k JOIN title_catalog c
    ON lower(c.title) = lower(k.q_title) AND (k.q_year IS NULL OR c.year = k.q_year)
  GROUP BY k.movie_id
),
title_hit AS (
  SELECT m.movie_id, arg_min(c.catalog_id, [CASE WHEN c.norm = m.norm THEN 0 ELSE 1 END, c.catalog_id]) AS catalog_id,
         bool_or(c.norm = m.norm) AS same_title
  FROM movie_words m JOIN catalog_words c ON m.words = c.words
  WHERE m.movie_id NOT IN (SELECT movie_id FROM exact_hit)
  GROUP BY m.movie_id
),
accepted AS (
  SELECT movie_id, catalog_id FROM exact_hit
  UNION ALL SELECT movie_id, catalog_id FROM title_hit WHERE same_title
),
enriched AS (
  SELECT a.movie_id, c.director, c.plot, c.box_office
  FROM accepted a JOIN title_catalog c ON a.catalog_id = c.catalog_id
)"""

APPLY_ENRICHMENT_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _WORDS,
    _GRAMS,
    _OUTCOMES,
    _ACCEPTED,
    body="""
SELECT o.movie_id, o.outcome, e.director, e.plot, e.box_office
FROM outcome o LEFT JOIN enriched e ON o.movie_id = e.movie_id""",
)

MOVIE_TABLE_SQL_BODY = """
SELECT p.movie_id, p.title, p.release_year, e.director, e.plot, e.box_office, p.decade
FROM movie_plain p LEFT JOIN enriched e ON p.movie_id = e.movie_id"""

LOAD_MOVIES_SQL = with_ctes(KEPT_MOVIES, MOVIE_ROWS, _CATALOG, _WORDS, _ACCEPTED, body=MOVIE_TABLE_SQL_BODY)

_MOVIE_TABLE = f"""
movie AS ({MOVIE_TABLE_SQL_BODY}
)"""

TOP_DIRECTOR_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _WORDS,
    _ACCEPTED,
    _MOVIE_TABLE,
    body="""
SELECT director, count(*) AS total_movies FROM movie
WHERE director IS NOT NULL AND director <> ''
GROUP BY director ORDER BY total_movies DESC, director LIMIT 1""",
)

BOX_OFFICE_BY_DECADE_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    _CATALOG,
    _WORDS,
    _ACCEPTED,
    body=f"""
SELECT decade, count(*) AS movies, count(amount) AS with_amount, CAST(sum(amount) AS DECIMAL(38,0)) AS total_box_office,
       median(amount) AS median_box_office
FROM (SELECT p.decade, CASE WHEN regexp_full_match(t, '\\$[0-9,]+') AND length(regexp_replace(t, '[$,]', '', 'g')) BETWEEN 1 AND 15
                            THEN CAST(regexp_replace(t, '[$,]', '', 'g') AS BIGINT) END AS amount
      FROM (SELECT movie_id, {strip('box_office')} AS t FROM enriched) e JOIN movie_plain p ON e.movie_id = p.movie_id)
WHERE decade IS NOT NULL GROUP BY decade""",
)
