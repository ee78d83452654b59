"""A small hand-made warehouse input that reaches every match outcome.

All titles, people and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from reelhouse.sources.landed import LANDED_TABLES

MOVIES = [
    (1, "Paper Harbor (1995)", "Drama|Comedy"),
    (2, "Lantern, The (1999)", "Drama"),
    (3, "Quiet Orbit", "(no genres listed)"),
    (4, "Star-Crossed: Two (2001)", "Sci-Fi| Drama|Drama"),
    (5, "Kite (2010)", "Comedy"),
    (6, "Paper Harbor (1995)", "Horror"),
    (7, 'Say "Hi", Sam (2003)', "Musical"),
]
RATINGS = [
    (1, 1, 4.0, 1000000000),
    (2, 1, 5.0, 1000000060),
    (1, 1, 1.0, 1000000000),
    (1, 1, 3.0, 1000000120),
    (1, 2, 4.5, 1000000180),
    (2, 3, 2.0, 1000000240),
    (3, 4, 4.5, 1000000300),
    (3, 5, 0.0, 1000000360),
    (3, 6, 1.5, 1000000420),
]
CATALOG = [
    (1, "Paper Harbor", "1995", "Ada Reyes", "A port made of paper.", "$1,200"),
    (2, "The Lantern", "1999", "Bo Lind", "A light goes out.", "$300"),
    (3, "Quiet Orbit", "2015", "N/A", "Nothing happens.", "N/A"),
    (4, "Star-Crossed Two", "2002", "Ada Reyes, Bo Lind", "Two ships meet.", "$45"),
    (5, "Kites", "2010", "Cy Oda", "Wind.", "$7"),
    (6, "Kiter", "2011", "Cy Oda", "More wind.", "$8"),
]
LANDED_AT = dt.datetime(2001, 9, 10, tzinfo=dt.timezone.utc)


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in LANDED_TABLES[name].items())


def write_landed(spark, root, movies=None, ratings=None, catalog=None, lookup_log=None, landed=None):
    """Write landed tables under ``root`` in the layout the jobs read."""
    movies = MOVIES if movies is None else movies
    ratings = RATINGS if ratings is None else ratings
    m = [(i, t, g, "movies/batch-00000.csv", n + 2) for n, (i, t, g) in enumerate(movies)]
    r = [
        (u, mv, x, ts, "ratings/2001-09-10/drop-00000.csv", n + 2, landed[n] if landed else LANDED_AT)
        for n, (u, mv, x, ts) in enumerate(ratings)
    ]
    spark.createDataFrame(m, ddl("movies")).write.parquet(f"{root}/movies.parquet")
    spark.createDataFrame(r, ddl("ratings")).write.parquet(f"{root}/ratings.parquet")
    spark.createDataFrame(CATALOG if catalog is None else catalog, ddl("title_catalog")).write.parquet(
        f"{root}/title_catalog.parquet"
    )
    spark.createDataFrame(lookup_log or [], ddl("lookup_log")).write.parquet(f"{root}/lookup_log.parquet")
    return root
