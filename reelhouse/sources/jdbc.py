"""Delivery of new warehouse rows to an external relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.loading import new_rows
from reelhouse.session import staged
from reelhouse.sources.warehouse import LOAD_ORDER, Warehouse

# The key each table's rows are matched on in the target database.
EXPORT_KEYS = {
    "user_t": ["user_id"],
    "genre": ["genre_name"],
    "movie": ["movie_id"],
    "movie_genre": ["movie_id", "genre_id"],
    "rating": ["user_id", "movie_id", "rating_ts"],
}
# Ids that the target database assigns by itself.
TARGET_IDS = {"genre": "genre_id", "rating": "rating_id"}


def with_target_genres(links: DataFrame, genre: DataFrame, target: DataFrame) -> DataFrame:
    """Genre links with the ids that the ``target`` genre table has for the same names."""
    ids = genre.join(target.select("genre_name", F.col("genre_id").alias("_target")), "genre_name").select("genre_id", "_target")
    return links.join(ids, "genre_id").select("movie_id", F.col("_target").alias("genre_id"))


def _held(wh: Warehouse, url: str, table: str, properties: dict, readers: int) -> DataFrame:
    """The target's keys, read in ranges of the first one where that is a number."""
    key = EXPORT_KEYS[table]
    if table == "genre":
        return wh.spark.read.jdbc(url, table, properties=properties).select(*key)
    ends = wh.spark.read.jdbc(url, f"(SELECT min({key[0]}) AS lo, max({key[0]}) AS hi FROM {table}) ends", properties=properties).first()
    lo, hi = ends[0] or 0, ends[1] or 0
    return wh.spark.read.jdbc(url, table, key[0], lo, hi + 1, readers, properties=properties).select(*key)


def export_new_rows(wh: Warehouse, url: str, properties: dict, tables: list[str] | None = None, readers: int = 16) -> dict[str, DataFrame]:
    """Append to each target table the rows whose key it does not hold yet.

    Parents go before children, so foreign keys in the target hold at every
    step. Returns the rows sent per table. ``readers`` connections read the
    target's keys.
    """
    sent = {}
    for t in tables or LOAD_ORDER:
        rows = wh.read(t)
        if t == "movie_genre":
            rows = with_target_genres(rows, wh.read("genre"), wh.spark.read.jdbc(url, "genre", properties=properties))
        fresh = new_rows(rows, _held(wh, url, t, properties, readers), EXPORT_KEYS[t]).drop(TARGET_IDS.get(t, ""))
        sent[t] = staged(fresh, f"export-{t}")
        sent[t].write.jdbc(url, t, mode="append", properties=properties)
    return sent
