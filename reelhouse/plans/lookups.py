"""Jobs over the cache of earlier catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import lookups
from reelhouse.plans.context import Run
from reelhouse.plans.sql_common import KEPT_MOVIES, MOVIE_ROWS, with_ctes


def decode_lookup_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed candidate records from the found replies in the lookup cache."""
    return lookups.decode_responses(Run(spark, root).lookup_log)


def latest_lookup_answers(spark: SparkSession, root: str) -> DataFrame:
    """One cached answer per distinct request, so answered requests are never sent again."""
    return lookups.latest_answers(Run(spark, root).lookup_log)


def lookup_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cached lookups per kind and result class: misses apart from service errors."""
    return lookups.error_summary(Run(spark, root).lookup_log)


def daily_lookup_quota(spark: SparkSession, root: str) -> DataFrame:
    """Lookups spent per UTC day against the daily quota."""
    return lookups.daily_quota(Run(spark, root).lookup_log)


def uncached_requests(spark: SparkSession, root: str) -> DataFrame:
    """The next requests the cascade needs that the cache has not answered."""
    run = Run(spark, root)
    return lookups.uncached_requests(run.movie_keys, lookups.latest_answers(run.lookup_log))


# -- reference SQL (DuckDB) ---------------------------------------------------

REPLIES = """
replies AS (
  SELECT *, CASE WHEN coalesce(http_status = 200, false) AND json_valid(body)
                 THEN json_type(body) = 'OBJECT' ELSE false END AS answered
  FROM lookup_log
),
answers AS (
  SELECT *, coalesce(json_extract_string(body, '$.Response') = 'True', false) AS found
  FROM (SELECT * FROM replies WHERE answered)
),
latest AS (
  SELECT kind, q_title, q_year, request_id, found, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, q_title, q_year ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM answers)
  WHERE rn = 1
)"""

DECODE_LOOKUP_RESPONSES_SQL = with_ctes(
    REPLIES,
    body="""
SELECT request_id, kind, q_title, q_year, 0 AS pos,
       CASE WHEN kind = 'title' THEN coalesce(json_extract_string(body, '$.Title'), '')
            ELSE json_extract_string(body, '$.Title') END AS title,
       json_extract_string(body, '$.Year') AS year, json_extract_string(body, '$.Director') AS director,
       json_extract_string(body, '$.Plot') AS plot, json_extract_string(body, '$.BoxOffice') AS box_office
FROM answers WHERE found AND kind <> 'search'
UNION ALL
SELECT request_id, kind, q_title, q_year, CAST(i - 1 AS INTEGER),
       json_extract_string(s, '$[' || (i - 1) || '].Title'), json_extract_string(s, '$[' || (i - 1) || '].Year'),
       NULL, NULL, NULL
FROM (SELECT *, unnest(range(1, CAST(json_array_length(s) AS BIGINT) + 1)) AS i
      FROM (SELECT *, json_extract(body, '$.Search') AS s FROM answers WHERE found AND kind = 'search')
      WHERE json_type(s) = 'ARRAY')""",
)

LATEST_LOOKUP_ANSWERS_SQL = with_ctes(REPLIES, body="SELECT * FROM latest")

LOOKUP_ERROR_SUMMARY_SQL = with_ctes(
    REPLIES,
    body="""
SELECT kind, result_class, count(*) AS requests FROM (
  SELECT r.kind,
         CASE WHEN r.http_status IS NULL THEN 'no_reply'
              WHEN r.http_status <> 200 THEN 'http_error'
              WHEN NOT r.answered THEN 'bad_body'
              WHEN a.found THEN 'found' ELSE 'not_found' END AS result_class
  FROM replies r LEFT JOIN answers a ON r.request_id = a.request_id)
GROUP BY 1, 2""",
)

DAILY_LOOKUP_QUOTA_SQL = with_ctes(
    REPLIES,
    body="""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS requests,
       count(*) FILTER (WHERE answered) AS answered, count(*) FILTER (WHERE NOT answered) AS failed,
       count(*) > 1000 AS over_quota
FROM replies GROUP BY 1""",
)

UNCACHED_REQUESTS_SQL = with_ctes(
    KEPT_MOVIES,
    MOVIE_ROWS,
    REPLIES,
    body="""
SELECT kind, q_title, q_year, count(*) AS movies FROM (
  SELECT 'exact' AS kind, m.q_title, m.q_year FROM movie_keys m
  LEFT JOIN latest e ON e.kind = 'exact' AND e.q_title = m.q_title AND e.q_year IS NOT DISTINCT FROM m.q_year
  WHERE e.request_id IS NULL
  UNION ALL
  SELECT 'title', m.q_title, NULL FROM movie_keys m
  JOIN latest e ON e.kind = 'exact' AND e.q_title = m.q_title AND e.q_year IS NOT DISTINCT FROM m.q_year AND NOT e.found
  LEFT JOIN latest t ON t.kind = 'title' AND t.q_title = m.q_title AND t.q_year IS NULL
  WHERE t.request_id IS NULL
  UNION ALL
  SELECT 'search', m.q_title, NULL FROM movie_keys m
  JOIN latest e ON e.kind = 'exact' AND e.q_title = m.q_title AND e.q_year IS NOT DISTINCT FROM m.q_year AND NOT e.found
  JOIN latest t ON t.kind = 'title' AND t.q_title = m.q_title AND t.q_year IS NULL AND NOT t.found
  LEFT JOIN latest s ON s.kind = 'search' AND s.q_title = m.q_title AND s.q_year IS NULL
  WHERE s.request_id IS NULL)
GROUP BY 1, 2, 3""",
)
