"""Continuous loads with Structured Streaming.

Every stream reads landed files with ``readStream`` and hands each micro-batch
to ``foreachBatch``, which merges it into stored tables with the same rules as
the batch jobs: validate, quarantine, keep the first line per key.

A micro-batch may be replayed after a stop at any point. Lines are therefore
stored with the number of their batch, and sums are derived from the lines that
a batch has stored, whether in this attempt or an earlier one. Every change is
added once for its batch number. Files may also land out of order: a line is
stored if its key is new or was only seen further on in the source, and readers
take the first line of each key. A store belongs to one checkpoint folder.

Tables that grow with every batch are split into folders: ratings by the month of
rating time, which is part of their key, and derived rows by batch. A batch reads
the folders of its own months and its own number only, however much is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.values import tenths
from reelhouse.operators import budget, cleaning, loading, lookups, matching, transform
from reelhouse.session import cut
from reelhouse.sources.landed import LANDED_TABLES, conform
from reelhouse.sources.warehouse import TABLE_SCHEMAS, Warehouse

DAY = 86400
LATENESS_DAYS = 7
BATCH_SIZE = 128 << 20

STREAM_TABLES = {
    "staged_movie": "movie_id bigint, title string, genres string, src_file string, src_line bigint",
    "quarantine_movie": "src_file string, src_line bigint, movie_id bigint, title string, reason string",
    "staged_rating": (
        "user_id bigint, movie_id bigint, rating decimal(3,1), rating_ts timestamp_ntz, "
        "src_file string, src_line bigint, ts bigint, landed_at timestamp, "
        "old_rating decimal(3,1), old_landed_at timestamp, batch bigint, month int"
    ),
    "quarantine_rating": "src_file string, src_line bigint, user_id bigint, movie_id bigint, rating double, reason string",
    "movie_means": "movie_id bigint, n bigint, s10 bigint, batch bigint",
    "window_open": "window_day bigint, counted bigint, s10 bigint, dropped bigint, landed_s bigint, batch bigint",
    "window_final": "window_day bigint, counted bigint, s10 bigint, dropped bigint, batch bigint",
    "window_after": "window_day bigint, counted bigint, s10 bigint, dropped bigint, batch bigint",
    "review": "movie_id bigint, csv_title string, suggested_match string, year string, score double, outcome string",
    "movie_match": (
        "movie_id bigint, src_file string, src_line bigint, outcome string, catalog_id bigint, score double, "
        "csv_title string, suggested_match string, year string"
    ),
    "candidates": (
        "request_id bigint, kind string, q_title string, q_year string, pos int, title string, "
        "year string, director string, plot string, box_office string"
    ),
    "answer_cache": "kind string, q_title string, q_year string, request_id bigint, found boolean, fetched_at timestamp, batch bigint",
}
SPLIT_BY = {"staged_rating": "month", "movie_means": "batch", "answer_cache": "batch"}


def stream_store(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root, {**TABLE_SCHEMAS, **STREAM_TABLES}, SPLIT_BY)
    wh.create()
    return wh


def read_stream(spark: SparkSession, landed_root: str, name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """A landed table as a stream of files, oldest first; a batch takes files up to ``batch_size`` bytes.

    A batch costs the same few jobs however small it is, so many small files share one.
    """
    ddl = ", ".join(f"{c} {t}" for c, t in LANDED_TABLES[name].items())
    # A glob names the table whether it is one file or a folder of files.
    path = f"{landed_root.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(ddl).option("maxBytesPerTrigger", str(batch_size)).parquet(path)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available, batch by batch, then stop."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _append_new(wh: Warehouse, table: str, rows: DataFrame, key: list[str]) -> None:
    wh.append(table, loading.new_rows(rows, wh.read(table), key))


def _append_once(wh: Warehouse, table: str, rows: DataFrame, number: int) -> None:
    """Append what batch ``number`` adds, unless an earlier attempt has stored it."""
    if wh.read(table).where(F.col("batch") == number).isEmpty():
        wh.append(table, rows.withColumn("batch", F.lit(number)))


def _first_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """The first line of each key in source order."""
    rest = [c for c in lines.columns if c not in key]
    first = F.min_by(F.struct(*rest), F.struct("src_file", "src_line")).alias("_first")
    return lines.groupBy(*key).agg(first).select(*key, "_first.*").select(lines.columns)


def _ahead_of_stored(lines: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Lines whose key isn't stored, or only from further on in the source."""
    known = stored.withColumn("_at", F.struct("src_file", "src_line")).drop("src_file", "src_line")
    return lines.join(known, key, "left").where("_at is null or struct(src_file, src_line) < _at").drop("_at")


# -- movies -------------------------------------------------------------------

def staged_movies(wh: Warehouse) -> DataFrame:
    """The first valid line of each movie among all that have landed."""
    return _first_lines(wh.read("staged_movie"), ["movie_id"])


def merge_movie_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Quarantine bad lines and store the first valid line of each id."""
    batch = conform(batch, LANDED_TABLES["movies"])
    _append_new(wh, "quarantine_movie", cleaning.quarantine_movies(batch), ["src_file", "src_line", "reason"])
    stored = staged_movies(wh).select("movie_id", "src_file", "src_line")
    wh.append("staged_movie", _ahead_of_stored(cleaning.clean_movies(batch), stored, ["movie_id"]))


def movie_load_handler(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_movie_batch(wh, batch)

    return handle


def movie_matching_handler(wh: Warehouse, catalog: DataFrame) -> Callable[[DataFrame, int], None]:
    """Match each kept movie line once.

    A movie is matched again only if an earlier line of it lands later and takes the
    place of the kept one, since its title may differ. Outcome and suggestion are stored
    together with the line they belong to, in one write.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_movie_batch(wh, batch)
        keys = transform.with_lookup_keys(staged_movies(wh))
        pending = cut(loading.new_rows(keys, wh.read("movie_match"), ["movie_id", "src_file", "src_line"]))
        outcomes = cut(matching.match_cascade(pending, catalog))
        review = matching.review_queue(outcomes, pending, catalog).drop("score", "outcome")
        lines = pending.select("movie_id", "src_file", "src_line")
        wh.append("movie_match", outcomes.join(lines, "movie_id").join(review, "movie_id", "left"))

    return handle


def matched_movies(wh: Warehouse) -> DataFrame:
    """The outcome of each movie by its kept line, with the suggestion if a person has to check it."""
    return _first_lines(wh.read("movie_match"), ["movie_id"])


def review_queue(wh: Warehouse) -> DataFrame:
    """The suggestions that a person has to check."""
    doubtful = matched_movies(wh).where(F.col("outcome").isin(*matching.REVIEWED))
    return doubtful.select("movie_id", "csv_title", "suggested_match", "year", "score", "outcome")


# -- ratings ------------------------------------------------------------------

RATING_KEY = ["user_id", "movie_id", "rating_ts"]


def staged_ratings(wh: Warehouse) -> DataFrame:
    """The first valid line of each rating among all that have landed."""
    return _first_lines(wh.read("staged_rating"), RATING_KEY)


def merge_rating_batch(wh: Warehouse, batch: DataFrame, kept_movies: DataFrame, number: int) -> DataFrame:
    """Quarantine bad lines and store first lines; returns all that batch ``number`` has stored.

    ``old_rating`` and ``old_landed_at`` are those of the line that a stored one takes the place of.
    """
    batch = conform(batch, LANDED_TABLES["ratings"])
    _append_new(
        wh, "quarantine_rating", cleaning.quarantine_ratings(batch, kept_movies), ["src_file", "src_line", "reason"]
    )
    clean = cut(cleaning.clean_ratings(batch, kept_movies).withColumn("month", F.expr("100 * year(rating_ts) + month(rating_ts)")))
    # One number for each calendar month that the batch reaches.
    months = F.col("month").isin([r.month for r in clean.select("month").distinct().collect()])
    stored = _first_lines(wh.read("staged_rating").where(months), RATING_KEY).select(
        *RATING_KEY, "src_file", "src_line", F.col("rating").alias("old_rating"), F.col("landed_at").alias("old_landed_at")
    )
    fresh = _ahead_of_stored(clean, stored, RATING_KEY)
    wh.append("staged_rating", fresh.withColumn("batch", F.lit(number)))
    return wh.read("staged_rating").where(months & (F.col("batch") == number))


def _changes(new: DataFrame) -> DataFrame:
    """A stored line counts once more (``n`` = 1), the line that it takes the place of once less."""
    plus = new.select("movie_id", "ts", "landed_at", F.lit(1).alias("n"), tenths(F.col("rating")).alias("t"))
    minus = new.where("old_rating is not null").select(
        "movie_id", "ts", F.col("old_landed_at").alias("landed_at"), F.lit(-1).alias("n"), (-tenths(F.col("old_rating"))).alias("t")
    )
    return plus.unionByName(minus)


def add_movie_means(wh: Warehouse, new: DataFrame, number: int) -> None:
    """Add the count and sum per movie of what batch ``number`` stored."""
    inc = _changes(new).groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("t").alias("s10"))
    _append_once(wh, "movie_means", inc, number)


def movie_means(wh: Warehouse) -> DataFrame:
    """Count ``n`` and sum ``s10`` (in tenths of a star) of kept ratings per movie."""
    return wh.read("movie_means").groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("s10").alias("s10"))


def _window_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_day").agg(*[F.sum(c).alias(c) for c in ("counted", "s10", "dropped")])


def add_daily_windows(wh: Warehouse, new: DataFrame, number: int, lateness_days: int = LATENESS_DAYS) -> None:
    """Fold what batch ``number`` stored into daily event-time windows of the rating time.

    A row counts in its window when it landed no later than seven days after
    the window's end, else it is counted apart as dropped. Once the latest
    landing time passes a window's end by seven days, the window is emitted to
    ``window_final`` and leaves the open state, which therefore spans about
    eight days of windows. Rows that still reach an emitted window (late
    drops, or lines out of landing order) go to ``window_after``, so no row
    is ever lost.

    The open state is replaced last and as a whole. Its row without a day holds
    the latest landing time and the last batch that was folded in, so a replayed
    batch either starts from the same state again or has nothing left to do.
    """
    state = wh.read("window_open")
    last = state.where("window_day is null").select("landed_s", "batch").first()
    if last and last.batch >= number:
        return
    day = F.floor(F.col("ts") / DAY).cast("long")
    closes_us = (day + 1 + lateness_days) * DAY * 1_000_000
    contrib = _changes(new).select(
        day.alias("window_day"), (F.unix_micros("landed_at") > closes_us).alias("late"), "n", "t", F.unix_seconds("landed_at").alias("landed_s")
    )
    on_time = lambda c: F.sum(F.when(~F.col("late"), F.col(c)).otherwise(0))
    inc = contrib.groupBy("window_day").agg(
        on_time("n").alias("counted"), on_time("t").alias("s10"), F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("dropped")
    )
    high = contrib.agg(F.max("landed_s")).first()[0]
    if high is None:
        return
    mark = max(high, last.landed_s if last else high)

    emitted = wh.read("window_final").where(F.col("batch") < number).select("window_day")
    tag = F.lit(number).cast("long")
    _append_new(wh, "window_after", inc.join(emitted, "window_day", "left_semi").withColumn("batch", tag), ["window_day", "batch"])
    days = state.where("window_day is not null").select("window_day", "counted", "s10", "dropped")
    merged = _window_sums(days.unionByName(inc.join(emitted, "window_day", "left_anti"))).withColumn("batch", tag)
    done = (F.col("window_day") + 1 + lateness_days) * DAY < F.lit(mark)
    _append_new(wh, "window_final", merged.where(done), ["window_day"])
    latest = wh.spark.createDataFrame([(None, 0, 0, 0, int(mark), number)], STREAM_TABLES["window_open"])
    wh.replace("window_open", merged.where(~done).withColumn("landed_s", F.lit(None).cast("long")).unionByName(latest))


def rating_handler(wh: Warehouse, kept_movies: DataFrame, means: bool = False, windows: bool = False):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = merge_rating_batch(wh, batch, kept_movies, int(epoch_id))
        if means:
            add_movie_means(wh, new, int(epoch_id))
        if windows:
            add_daily_windows(wh, new, int(epoch_id))

    return handle


def daily_windows(wh: Warehouse) -> DataFrame:
    """Every window with any kept rating: emitted, still open and later increments summed."""
    parts = [wh.read(t).select("window_day", "counted", "s10", "dropped") for t in ("window_final", "window_open", "window_after")]
    w = _window_sums(parts[0].unionByName(parts[1]).unionByName(parts[2]).where("window_day is not null")).where("counted + dropped > 0")
    return w.select(
        F.timestamp_add("SECOND", F.col("window_day") * DAY, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "window_start"
        ),
        F.col("counted").alias("ratings"),
        F.col("dropped").alias("dropped_late"),
        F.when(F.col("counted") > 0, F.col("s10") / (F.col("counted") * 10.0)).alias("avg_rating"),
    )


# -- lookup replies -----------------------------------------------------------

def lookup_handler(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    """Append the decoded candidates and the latest answers of each batch."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = conform(batch, LANDED_TABLES["lookup_log"])
        _append_new(wh, "candidates", lookups.decode_responses(batch), ["request_id", "pos"])
        _append_once(wh, "answer_cache", lookups.latest_answers(batch), int(epoch_id))

    return handle


def answer_cache(wh: Warehouse) -> DataFrame:
    """The latest answer to each request among all batches."""
    return lookups.latest_of(wh.read("answer_cache"))
