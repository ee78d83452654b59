"""The warehouse: typed Parquet tables under one root folder.

Each table is a folder of versions, ``<root>/<table>/v=<n>``. Appends add
files to the current version through Spark's job commit, so a failed append
leaves nothing behind. A rewrite (delete, merge, reset) writes the whole new
content into the next version; readers switch to it only once its job has
committed (``_SUCCESS`` is present), which makes the rewrite atomic for
readers. Old versions are left in place. A table can be split into folders by
its last column, so that a filter on it reads only the folders it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "user_t": "user_id bigint, username string",
    "genre": "genre_id int, genre_name string",
    "movie": (
        "movie_id bigint, title string, release_year int, director string, "
        "plot string, box_office string, decade string"
    ),
    "movie_genre": "movie_id bigint, genre_id int",
    "rating": "rating_id bigint, user_id bigint, movie_id bigint, rating decimal(3,1), rating_ts timestamp_ntz",
    "match_state": "movie_id bigint, outcome string, catalog_id bigint, score double, run int",
}

# Parents before children: the order of appends in a load.
LOAD_ORDER = ["user_t", "genre", "movie", "movie_genre", "rating"]
WAREHOUSE_TABLES = LOAD_ORDER + ["match_state"]


class Warehouse:
    """Handle on a warehouse root folder."""

    def __init__(
        self, spark: SparkSession, root: str, schemas: dict[str, str] | None = None, split_by: dict[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(TABLE_SCHEMAS if schemas is None else schemas)
        self.split_by = split_by or {}

    # -- paths and versions -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _numbers(self, table: str) -> dict[int, bool]:
        """Version numbers in use, and whether each version is complete."""
        fs, p = self._fs_path(f"{self.root}/{table}")
        found = [s.getPath() for s in fs.listStatus(p)] if fs.exists(p) else []
        return {int(f.getName()[2:]): fs.exists(f.suffix("/_SUCCESS")) for f in found if f.getName().startswith("v=")}

    def _versions(self, table: str) -> list[int]:
        return sorted(n for n, complete in self._numbers(table).items() if complete)

    def _path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:06d}"

    def schema(self, table: str) -> StructType:
        return StructType.fromDDL(self.schemas[table])

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    # -- reads and writes ---------------------------------------------------
    def create(self, tables: list[str] | None = None, replace: bool = False) -> None:
        """Create empty tables; with ``replace`` existing ones are emptied."""
        for t in tables or list(self.schemas):
            if replace or not self.exists(t):
                self.replace(t, self.spark.createDataFrame([], self.schema(t)))

    def read(self, table: str) -> DataFrame:
        versions = self._versions(table)
        if not versions:
            return self.spark.createDataFrame([], self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(self._path(table, versions[-1]))

    def append(self, table: str, df: DataFrame) -> None:
        versions = self._versions(table)
        if not versions:
            self.replace(table, df)
            return
        self._write(table, df, versions[-1], "append")

    def replace(self, table: str, df: DataFrame) -> None:
        """Write the whole new content of a table as its next version."""
        nxt = max(self._numbers(table), default=0) + 1  # also past versions that a crash left unfinished
        # Materialise before writing: the new version may be computed from
        # the current one, which stays readable until the write commits.
        self._write(table, df, nxt, "errorifexists")

    def count(self, table: str) -> int:
        return self.read(table).count()

    def _write(self, table: str, df: DataFrame, version: int, mode: str) -> None:
        by = self.split_by.get(table)
        self._conform(table, df).write.mode(mode).parquet(self._path(table, version), partitionBy=by)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        schema = self.schema(table)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
