"""Checks of the warehouse rules that Parquet tables do not enforce.

Keys must be unique, references must resolve, required values must be
present and strings must fit their declared lengths. Each check is a
distributed aggregate or anti join that returns only the offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unique keys of each table.
UNIQUE_KEYS = [
    ("user_t", ["user_id"]),
    ("movie", ["movie_id"]),
    ("genre", ["genre_id"]),
    ("genre", ["genre_name"]),
    ("movie_genre", ["movie_id", "genre_id"]),
    ("rating", ["rating_id"]),
    ("rating", ["user_id", "movie_id", "rating_ts"]),
]
# Foreign keys: child table, column, parent table.
REFERENCES = [
    ("movie_genre", "movie_id", "movie"),
    ("movie_genre", "genre_id", "genre"),
    ("rating", "movie_id", "movie"),
    ("rating", "user_id", "user_t"),
]
# The key that names a row in reports.
ROW_KEYS = {
    "user_t": ["user_id"],
    "movie": ["movie_id"],
    "genre": ["genre_id"],
    "movie_genre": ["movie_id", "genre_id"],
    "rating": ["rating_id"],
}
# Maximum lengths, in characters, of string columns.
MAX_LENGTHS = [
    ("movie", "title", 300),
    ("movie", "director", 300),
    ("movie", "box_office", 50),
    ("movie", "decade", 10),
    ("user_t", "username", 200),
    ("genre", "genre_name", 100),
]


def key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and orphan references: ``table_name, rule, key_text, rows``."""
    parts = []
    for table, key in UNIQUE_KEYS:
        dup = (
            tables[table]
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), key_text(key).alias("key_text"), "rows")
        )
        parts.append(dup)
    for child in dict.fromkeys(r[0] for r in REFERENCES):
        rows, missing = tables[child], F.lit(False)
        for _, col, parent in (r for r in REFERENCES if r[0] == child):
            known = tables[parent].select(F.col(ROW_KEYS[parent][0]).alias(col)).distinct().withColumn(f"_{parent}", F.lit(True))
            rows = rows.join(known, col, "left")
            missing = missing | (F.col(col).isNotNull() & F.col(f"_{parent}").isNull())
        orphans = (
            rows.where(missing)
            .groupBy(key_text(ROW_KEYS[child]).alias("key_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(child).alias("table_name"), F.lit("orphan").alias("rule"), "key_text", "rows")
        )
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts)


def row_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Column rules broken by single rows: ``table_name, rule, key_text``."""
    checks: dict[str, list[tuple[str, Column]]] = {t: [] for t in ROW_KEYS}
    checks["movie"].append(("null_title", F.col("title").isNull()))
    for table, col, limit in MAX_LENGTHS:
        checks[table].append((f"{col}_too_long", F.length(F.col(col)) > limit))
    checks["rating"].append(("rating_out_of_range", (F.col("rating") < 0) | (F.col("rating") > 5)))
    checks["rating"].append(("null_reference", F.col("user_id").isNull() | F.col("movie_id").isNull()))
    checks["movie_genre"].append(("null_reference", F.col("movie_id").isNull() | F.col("genre_id").isNull()))
    parts = []
    for table, rules in checks.items():
        if not rules:
            continue
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        parts.append(
            tables[table].select(
                F.lit(table).alias("table_name"),
                F.explode(broken).alias("rule"),
                key_text(ROW_KEYS[table]).alias("key_text"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def without_rows(tables: dict[str, DataFrame], parent: str, doomed: DataFrame) -> dict[str, DataFrame]:
    """``parent`` without the rows in ``doomed``, and the tables that refer to it without theirs.

    Referring tables come first. Other parents of the removed rows stay, even
    when nothing refers to them any more.
    """
    key = ROW_KEYS[parent][0]
    ids = doomed.select(key).distinct()
    children = [child for child, _, p in REFERENCES if p == parent]
    return {t: tables[t].join(ids, key, "left_anti") for t in [*children, parent]}
