"""Jobs that load, check, rewrite and reset the warehouse tables.

Loads only ever append keys that are not stored yet, parents before
children, so running a load again adds nothing. Rewrites (deletes, merges,
resets) write a new version of a table that readers switch to atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import budget, cleaning, integrity, loading, matching
from reelhouse.plans.context import Run
from reelhouse.plans.sql_common import GENRES, KEPT_MOVIES, KEPT_RATINGS, MOVIE_QUARANTINE, RATING_QUARANTINE, with_ctes
from reelhouse.plans.staging import run_quarantine_movies, run_quarantine_ratings
from reelhouse.session import new_run_dir, staged
from reelhouse.sources.bulk_files import read_bulk_files, write_bulk_files
from reelhouse.sources.review_export import write_review
from reelhouse.sources.warehouse import LOAD_ORDER, WAREHOUSE_TABLES, Warehouse
from reelhouse.streaming.jobs import STREAM_TABLES


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.create()
    return wh


def tables_of(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in LOAD_ORDER}


def append_users(wh: Warehouse, run: Run) -> None:
    wh.append("user_t", loading.load_users(run.kept_lines, wh.read("user_t")))


def append_genres(wh: Warehouse, run: Run) -> None:
    wh.append("genre", loading.load_genres(run.genre_tokens, wh.read("genre")))


def append_movies(wh: Warehouse, run: Run, enrichment: DataFrame | None = None) -> None:
    """Fill null attributes of stored movies, then add the movies that aren't stored."""
    e = run.enrichment if enrichment is None else enrichment
    stored = wh.read("movie")
    if not stored.isEmpty() and not loading.fillable(stored, e).isEmpty():
        wh.replace("movie", loading.fill_missing(stored, e))
    wh.append("movie", loading.load_movies(run.kept_movies, e, wh.read("movie")))


def append_movie_genres(wh: Warehouse, run: Run) -> None:
    wh.append("movie_genre", loading.load_movie_genres(run.genre_tokens, wh.read("genre"), wh.read("movie_genre")))


def append_ratings(wh: Warehouse, run: Run) -> None:
    wh.append("rating", loading.load_ratings(run.kept_lines, wh.read("rating")))


def load_all(wh: Warehouse, run: Run, enrichment: DataFrame | None = None) -> None:
    """Append users, genres, movies, bridge and ratings, in that order."""
    append_users(wh, run)
    append_genres(wh, run)
    append_movies(wh, run, enrichment)
    append_movie_genres(wh, run)
    append_ratings(wh, run)


def loaded(spark: SparkSession, root: str, label: str) -> tuple[Warehouse, Run]:
    run = Run(spark, root)
    wh = new_warehouse(spark, label)
    load_all(wh, run)
    return wh, run


# -- the five loads -----------------------------------------------------------

def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension: everyone with a kept rating."""
    run, wh = Run(spark, root), new_warehouse(spark, "load-users")
    append_users(wh, run)
    return wh.read("user_t")


def load_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genre dictionary, ids in order of first appearance."""
    run, wh = Run(spark, root), new_warehouse(spark, "load-genres")
    append_genres(wh, run)
    return wh.read("genre")


def load_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every kept movie with release year, decade and accepted catalog attributes."""
    run, wh = Run(spark, root), new_warehouse(spark, "load-movies")
    append_movies(wh, run)
    return wh.read("movie")


def load_movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """The bridge between kept movies and genre ids."""
    run, wh = Run(spark, root), new_warehouse(spark, "load-movie-genres")
    append_genres(wh, run)
    append_movie_genres(wh, run)
    return wh.read("movie_genre")


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating fact table with surrogate ids in source order."""
    run, wh = Run(spark, root), new_warehouse(spark, "load-ratings")
    append_ratings(wh, run)
    return wh.read("rating")


# -- whole runs ---------------------------------------------------------------

def batch_violations(run: Run) -> DataFrame:
    m = run_quarantine_movies(run).select(F.lit("movie").alias("table_name"), "src_file", "src_line", "reason")
    r = run_quarantine_ratings(run).select(F.lit("rating").alias("table_name"), "src_file", "src_line", "reason")
    return m.unionByName(r)


def load_checked_batch(wh: Warehouse, run: Run) -> DataFrame:
    """Check every rule first; load all five tables only if no line breaks one.

    The violations are written beside the warehouse and returned from there,
    so the decision and the report rest on the same rows.
    """
    path = f"{wh.root}/batch_violations/{uuid.uuid4().hex[:12]}"
    batch_violations(run).write.parquet(path)
    violations = wh.spark.read.parquet(path)
    if violations.isEmpty():
        load_all(wh, run)
    return violations


def load_warehouse_batch(spark: SparkSession, root: str) -> DataFrame:
    """A batch that breaks any rule writes nothing; a clean one loads all five tables."""
    run, wh = Run(spark, root), new_warehouse(spark, "load-batch")
    return load_checked_batch(wh, run)


DAILY_TABLES = {t: STREAM_TABLES[t] for t in ("quarantine_movie", "quarantine_rating", "review")}


def store_quarantine(wh: Warehouse, run: Run) -> None:
    """Store each bad line of the landed tables once for each rule that it breaks."""
    line = ["src_file", "src_line", "reason"]
    wh.append("quarantine_movie", loading.new_rows(run_quarantine_movies(run), wh.read("quarantine_movie"), line))
    wh.append("quarantine_rating", loading.new_rows(run_quarantine_ratings(run), wh.read("quarantine_rating"), line))


def publish_reviews(wh: Warehouse, queue: DataFrame) -> None:
    """Add suggestions for movies that have none to the stored queue, and export them for a person to check."""
    reviews = staged(loading.new_rows(queue, wh.read("review"), ["movie_id"]), "reviews")
    if not reviews.isEmpty():
        write_review(reviews, f"{wh.root}/review_json/{uuid.uuid4().hex[:12]}")
        wh.append("review", reviews)


def match_pending(wh: Warehouse, run: Run) -> None:
    """Match the movies that have no match state yet and store their outcomes."""
    state = wh.read("match_state")
    outcomes = matching.match_cascade(budget.pending(run.movie_keys, state), run.catalog)
    wh.append("match_state", outcomes.withColumn("run", F.lit(loading.max_id(state, "run") + 1)))


def run_day(wh: Warehouse, run: Run) -> None:
    """Bring a warehouse, new or in use, up to date with the landed tables.

    Only movies without match state are matched. Accepted matches, old and new, fill null
    attributes of stored movies. Bad lines and reviews are stored once, and new reviews are
    also exported. A run that was stopped can be started again, and one without news changes nothing.
    """
    wh.schemas.update(DAILY_TABLES)
    wh.create(list(DAILY_TABLES))
    store_quarantine(wh, run)

    match_pending(wh, run)
    state = wh.read("match_state")
    load_all(wh, run, matching.apply_enrichment(run.movie_keys, state, run.catalog))
    publish_reviews(wh, matching.review_queue(state, run.movie_keys, run.catalog))


def warehouse_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run: clean, match, enrich, load the five tables and publish the review queue.

    Returns the row count of every table after the run.
    """
    wh = new_warehouse(spark, "etl-run")
    run_day(wh, Run(spark, root))
    counts = [wh.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reset(wh: Warehouse) -> None:
    """Empty every table and the match state; schemas stay and ids restart at one."""
    wh.create(WAREHOUSE_TABLES, replace=True)


def reset_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load everything, then reset: every table ends empty."""
    wh, run = loaded(spark, root, "reset")
    wh.append("match_state", run.outcomes.withColumn("run", F.lit(1)))
    reset(wh)
    rows = [(t, wh.count(t)) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def delete_rows(wh: Warehouse, table: str, doomed: DataFrame) -> None:
    """Delete movies, users or genres together with the rows that refer to them."""
    for t, kept in integrity.without_rows(tables_of(wh), table, doomed).items():
        wh.replace(t, kept)


def delete_movie_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete the movies whose id is divisible by ten, with their ratings and links."""
    wh, _ = loaded(spark, root, "delete-cascade")
    tables = ["movie", "movie_genre", "rating", "user_t", "genre"]
    before = {t: wh.count(t) for t in tables}
    doomed = wh.read("movie").where(F.col("movie_id") % 10 == 0)
    delete_rows(wh, "movie", doomed)
    rows = [(t, before[t] - wh.count(t), wh.count(t)) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def delete_user_genre_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete every tenth user and the placeholder genre, with all rows that refer to them."""
    wh, _ = loaded(spark, root, "delete-users")
    before = {t: wh.count(t) for t in LOAD_ORDER}
    delete_rows(wh, "user_t", wh.read("user_t").where(F.col("user_id") % 10 == 0))
    delete_rows(wh, "genre", wh.read("genre").where(F.col("genre_name") == "(no genres listed)"))
    rows = [(t, before[t] - wh.count(t), wh.count(t)) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def apply_decisions(wh: Warehouse, decisions: DataFrame, catalog: DataFrame) -> None:
    """Bring a person's ``decisions`` (``movie_id``, ``accepted``) on the review queue into the warehouse.

    The match state keeps each decision, so it is written first; everything else follows from
    it, and a stopped or repeated call ends in the same state. Suggested records fill null
    attributes of accepted movies. Decided movies leave the queue. Decisions on movies that
    aren't in doubt change nothing; of several on one movie, a rejection counts.
    """
    wh.schemas.update(DAILY_TABLES)
    wh.create(list(DAILY_TABLES))
    state = wh.read("match_state")
    made = decisions.where("accepted is not null").groupBy("movie_id").agg(F.min("accepted").alias("accepted"))
    in_doubt = F.col("outcome").isin(*matching.REVIEWED) & F.col("accepted").isNotNull()
    decided = state.join(made, "movie_id", "left").withColumn("_new", F.when(in_doubt, F.when(F.col("accepted"), matching.SUGGESTION_ACCEPTED).otherwise(matching.SUGGESTION_REJECTED)))
    if not decided.where("_new is not null").isEmpty():
        wh.replace("match_state", decided.withColumn("outcome", F.coalesce("_new", "outcome")))
        state = wh.read("match_state")
    accepted = state.where(F.col("outcome") == matching.SUGGESTION_ACCEPTED).join(catalog, "catalog_id").select("movie_id", "director", "plot", "box_office")
    stored = wh.read("movie")
    if not loading.fillable(stored, accepted).isEmpty():
        wh.replace("movie", loading.fill_missing(stored, accepted))
    open_ = state.where(F.col("outcome").isin(*matching.REVIEWED))
    if not wh.read("review").join(open_, "movie_id", "left_anti").isEmpty():
        wh.replace("review", wh.read("review").join(open_, "movie_id", "left_semi"))


def export_warehouse_files(spark: SparkSession, root: str) -> DataFrame:
    """The five tables written as files for a database's bulk loader, and every record read back from them."""
    wh, _ = loaded(spark, root, "bulk-export")
    path = f"{wh.root}/bulk_files"
    write_bulk_files(tables_of(wh), path)
    return read_bulk_files(spark, path, LOAD_ORDER)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys and orphan references in a freshly loaded warehouse."""
    wh, _ = loaded(spark, root, "key-check")
    return integrity.key_violations(tables_of(wh))


def row_violations(spark: SparkSession, root: str) -> DataFrame:
    """Column rules broken by rows of a freshly loaded warehouse."""
    wh, _ = loaded(spark, root, "row-check")
    return integrity.row_violations(tables_of(wh))


def fill_missing_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Load movies with no catalog, then merge accepted matches into null attributes only."""
    run, wh = Run(spark, root), new_warehouse(spark, "fill-missing")
    append_movies(wh, run, run.no_attributes)
    wh.replace("movie", loading.fill_missing(wh.read("movie"), run.enrichment))
    return wh.read("movie")


# -- incremental loads ----------------------------------------------------------

BATCH_LOG = {"rating_batch": "landing_day string", "quarantine_rating": STREAM_TABLES["quarantine_rating"]}


def landing_day(src_file) -> F.Column:
    """The landing day a rating file is named by: ``ratings/YYYY-MM-DD/...``."""
    return F.regexp_extract(src_file, r"^ratings/([^/]+)/", 1)


def load_ratings_by_day(wh: Warehouse, run: Run, days_per_job: int = 366, stop_after_jobs: int | None = None) -> None:
    """Load ratings one landing day at a time, in day order, resumable.

    Each landing day is one batch, recorded in ``rating_batch`` when done;
    recorded days are skipped on restart. Consecutive pending days are
    committed together by one job of at most ``days_per_job`` days. That
    gives the same table as one job per day: within the job a key's first
    line in source order wins, and source order follows day order because
    files are named by their landing day. A job that stopped after its
    rating append but before its log entry reruns harmlessly, since stored
    keys are never inserted again.
    """
    if "rating_batch" not in wh.schemas:
        wh.schemas.update(BATCH_LOG)
    wh.create([*BATCH_LOG, "rating"])
    lines = run.ratings.withColumn("_day", landing_day(F.col("src_file")))
    days = [r[0] for r in lines.select("_day").distinct().orderBy("_day").collect()]
    done = {r[0] for r in wh.read("rating_batch").collect()}
    pending = [d for d in days if d not in done]
    jobs = 0
    for i in range(0, len(pending), days_per_job):
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            return
        chunk = pending[i : i + days_per_job]
        # The range of file names reaches the scan; the day itself doesn't. Files named otherwise have the day "".
        files = F.col("src_file").between(f"ratings/{chunk[0]}/", f"ratings/{chunk[-1]}0") if chunk[0] else F.lit(True)
        batch = lines.where(files & F.col("_day").isin(chunk)).drop("_day")
        quarantine = cleaning.quarantine_ratings(batch, run.kept_movies)
        wh.append("quarantine_rating", loading.new_rows(quarantine, wh.read("quarantine_rating"), ["src_file", "src_line", "reason"]))
        kept = cleaning.clean_ratings(batch, run.kept_movies)
        wh.append("rating", loading.load_ratings(kept, wh.read("rating")))
        wh.append("rating_batch", wh.spark.createDataFrame([(d,) for d in chunk], BATCH_LOG["rating_batch"]))
        jobs += 1


def incremental_rating_load(spark: SparkSession, root: str) -> DataFrame:
    """Ratings loaded landing day by landing day; equals one full load."""
    run, wh = Run(spark, root), new_warehouse(spark, "incremental")
    load_ratings_by_day(wh, run)
    return wh.read("rating")


# -- reference SQL (DuckDB) ---------------------------------------------------

LOAD_USERS_SQL = with_ctes(
    KEPT_MOVIES, KEPT_RATINGS, body="SELECT DISTINCT user_id, 'User_' || CAST(user_id AS VARCHAR) AS username FROM kept_lines"
)
LOAD_GENRES_SQL = with_ctes(KEPT_MOVIES, GENRES, body="SELECT genre_id, genre_name FROM genre")
LOAD_MOVIE_GENRES_SQL = with_ctes(KEPT_MOVIES, GENRES, body="SELECT movie_id, genre_id FROM movie_genre")
LOAD_RATINGS_SQL = with_ctes(
    KEPT_MOVIES,
    KEPT_RATINGS,
    body="""
SELECT row_number() OVER (ORDER BY src_file, src_line) AS rating_id, user_id, movie_id, rating, rating_ts
FROM kept_lines""",
)
LOAD_WAREHOUSE_BATCH_SQL = with_ctes(
    KEPT_MOVIES,
    KEPT_RATINGS,
    MOVIE_QUARANTINE,
    RATING_QUARANTINE,
    body="""
SELECT 'movie' AS table_name, src_file, src_line, reason FROM movie_quarantine
UNION ALL SELECT 'rating', src_file, src_line, reason FROM rating_quarantine""",
)
