"""Shared pieces of the reference SQL, written for DuckDB.

The reference SQL states what several jobs return, independently of their
Spark plans; the tests run it in DuckDB over the same landed tables, which
are registered as views named ``movies``, ``ratings``, ``title_catalog`` and
``lookup_log``. Each piece below is a common table expression.
"""

from __future__ import annotations

from reelhouse.functions.text import WHITESPACE


def strip(expr: str) -> str:
    """SQL that strips Python's white space from both ends of ``expr``."""
    return f"trim({expr}, '{WHITESPACE}')"


def rounded_mean(rating: str = "rating") -> str:
    """Exact mean of decimal(3,1) ratings, rounded half up to two places."""
    t = f"CAST({rating} * 10 AS BIGINT)"
    return f"CAST(((20 * sum({t}) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(3,2))"


def mean_double(rating: str = "rating") -> str:
    return f"(sum(CAST({rating} * 10 AS BIGINT)) / (10.0 * count(*)))"


KEPT_MOVIES = f"""
movie_lines AS (
  SELECT *,
         movie_id IS NOT NULL AND title IS NOT NULL AND {strip('title')} <> ''
           AND length(title) <= 300 AS valid
  FROM movies
),
kept_movies AS (
  SELECT movie_id, title, genres, src_file, src_line FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY src_file, src_line) AS rn
    FROM movie_lines WHERE valid)
  WHERE rn = 1
)"""

MOVIE_QUARANTINE = f"""
movie_quarantine AS (
  SELECT DISTINCT src_file, src_line, movie_id, title, reason FROM (
    SELECT src_file, src_line, movie_id, title, 'missing_id' AS reason FROM movies WHERE movie_id IS NULL
    UNION ALL SELECT src_file, src_line, movie_id, title, 'missing_title' FROM movies WHERE title IS NULL
    UNION ALL SELECT src_file, src_line, movie_id, title, 'blank_title' FROM movies
      WHERE title IS NOT NULL AND {strip('title')} = ''
    UNION ALL SELECT src_file, src_line, movie_id, title, 'title_too_long' FROM movies WHERE length(title) > 300)
)"""

# Kept rating lines, with the landed columns. Depends on KEPT_MOVIES.
KEPT_RATINGS = """
rating_lines AS (
  SELECT r.*,
         CASE WHEN r.rating IS NOT NULL AND NOT isnan(r.rating)
              THEN round(TRY_CAST(CAST(r.rating AS VARCHAR) AS DECIMAL(38,10)), 1) END AS r1,
         k.movie_id IS NOT NULL AS known
  FROM ratings r LEFT JOIN (SELECT movie_id FROM kept_movies) k ON r.movie_id = k.movie_id
),
valid_rating_lines AS (
  SELECT *, CAST(r1 AS DECIMAL(3,1)) AS rating_value, make_timestamp(ts * 1000000) AS rating_ts
  FROM rating_lines
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND r1 IS NOT NULL AND r1 BETWEEN 0 AND 5 AND known
),
kept_lines AS (
  SELECT user_id, movie_id, rating_value AS rating, rating_ts, src_file, src_line, ts, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, ts ORDER BY src_file, src_line) AS rn
    FROM valid_rating_lines)
  WHERE rn = 1
),
rating AS (SELECT user_id, movie_id, rating, rating_ts FROM kept_lines)"""

RATING_QUARANTINE = """
rating_quarantine AS (
  SELECT DISTINCT src_file, src_line, user_id, movie_id, rating, reason FROM (
    SELECT *, 'missing_user' AS reason FROM rating_lines WHERE user_id IS NULL
    UNION ALL SELECT *, 'missing_movie' FROM rating_lines WHERE movie_id IS NULL
    UNION ALL SELECT *, 'missing_ts' FROM rating_lines WHERE ts IS NULL
    UNION ALL SELECT *, 'missing_rating' FROM rating_lines WHERE rating IS NULL
    UNION ALL SELECT *, 'nan_rating' FROM rating_lines WHERE isnan(rating)
    UNION ALL SELECT *, 'rating_out_of_range' FROM rating_lines
      WHERE rating IS NOT NULL AND NOT isnan(rating) AND (r1 IS NULL OR r1 < 0 OR r1 > 5)
    UNION ALL SELECT *, 'unknown_movie' FROM rating_lines WHERE movie_id IS NOT NULL AND NOT known)
)"""

# Genre tokens, dictionary and bridge. Depends on KEPT_MOVIES.
GENRES = f"""
genre_lists AS (
  SELECT movie_id, src_file, src_line, string_split(genres, '|') AS parts
  FROM kept_movies WHERE genres IS NOT NULL AND {strip('genres')} <> ''
),
genre_tokens AS (
  SELECT movie_id, src_file, src_line, CAST(i - 1 AS INTEGER) AS pos, {strip('parts[i]')} AS genre
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM genre_lists)
),
genre AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS genre_id, genre AS genre_name
  FROM (SELECT genre, min(seen) AS first_seen
        FROM (SELECT genre, row_number() OVER (ORDER BY src_file, src_line, pos) AS seen FROM genre_tokens)
        GROUP BY genre)
),
movie_genre AS (
  SELECT DISTINCT t.movie_id, g.genre_id FROM genre_tokens t JOIN genre g ON t.genre = g.genre_name
)"""

# Lookup keys and stored movie rows without catalog attributes. Depends on KEPT_MOVIES.
MOVIE_ROWS = f"""
movie_keys AS (
  SELECT movie_id, title, src_file, src_line,
         CASE WHEN contains(title, '(') AND contains(right(title, 5), ')')
              THEN {strip("regexp_extract(title, '(?s)^(.*)\\(', 1)")} ELSE title END AS q_title,
         CASE WHEN contains(title, '(') AND contains(right(title, 5), ')')
              THEN CASE WHEN length(title) >= 5 THEN substring(title, length(title) - 4, 4)
                        ELSE left(title, length(title) - 1) END END AS q_year
  FROM kept_movies
),
movie_plain AS (
  SELECT movie_id, title, release_year,
         CASE WHEN release_year IS NOT NULL THEN CAST(release_year - release_year % 10 AS VARCHAR) || 's' END AS decade
  FROM (SELECT movie_id, title,
               TRY_CAST(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1) AS INTEGER) AS release_year
        FROM kept_movies)
)"""


def with_ctes(*parts: str, body: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n" + body
