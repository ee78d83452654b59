"""Readers for the landed inputs.

The landed tables are Parquet, one folder or file per table under a root
folder. Raw CSV drops can be read with the same column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.csv_drops import read_csv_by_name

MOVIES_COLUMNS = {
    "movie_id": "bigint",
    "title": "string",
    "genres": "string",
    "src_file": "string",
    "src_line": "bigint",
}
RATINGS_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "src_file": "string",
    "src_line": "bigint",
    "landed_at": "timestamp",
}
CATALOG_COLUMNS = {
    "catalog_id": "bigint",
    "title": "string",
    "year": "string",
    "director": "string",
    "plot": "string",
    "box_office": "string",
}
LOOKUP_LOG_COLUMNS = {
    "request_id": "bigint",
    "kind": "string",
    "q_title": "string",
    "q_year": "string",
    "http_status": "int",
    "body": "string",
    "fetched_at": "timestamp",
}

LANDED_TABLES = {
    "movies": MOVIES_COLUMNS,
    "ratings": RATINGS_COLUMNS,
    "title_catalog": CATALOG_COLUMNS,
    "lookup_log": LOOKUP_LOG_COLUMNS,
}


def conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select the named columns in order, cast to their types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``, with its fixed columns."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), LANDED_TABLES[name])


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Movie lines of headed CSV files (``movieId,title,genres``), with ``bad_id``.

    Titles may hold anything, line breaks included. An id that is not a 64-bit integer
    becomes null and sets ``bad_id``; a missing one is only null, and the cleaning rules
    reject both. ``src_file`` and ``src_line`` come from columns of these names, else they
    are the file's path and the line where the record begins.
    """
    raw = _placed(read_csv_by_name(spark, path, ["movieId", "title", "genres", "src_file", "src_line"]))
    read = F.col("movieId").try_cast("bigint")
    return raw.select("src_file", "src_line", read.alias("movie_id"), "title", "genres", (F.col("movieId").isNotNull() & read.isNull()).alias("bad_id"))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating lines of headed CSV files (``userId,movieId,rating,timestamp``), with ``bad_fields``.

    A field that can't be read as its type becomes null and counts as bad; an empty one is
    only null. ``src_file`` and ``src_line`` are found as for movies.
    """
    types = {"user_id": ("userId", "bigint"), "movie_id": ("movieId", "bigint"), "rating": ("rating", "double"), "ts": ("timestamp", "bigint")}
    raw = _placed(read_csv_by_name(spark, path, [*(c for c, _ in types.values()), "src_file", "src_line"]))
    bad = [(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).cast("int") for c, t in types.values()]
    read = [F.col(c).try_cast(t).alias(name) for name, (c, t) in types.items()]
    return raw.select("src_file", "src_line", *read, F.current_timestamp().alias("landed_at"), sum(bad, F.lit(0)).alias("bad_fields"))


def _placed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("src_file", F.coalesce("src_file", "file")).withColumn("src_line", F.coalesce(F.col("src_line").try_cast("bigint"), "line"))
