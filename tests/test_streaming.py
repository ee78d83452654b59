"""Streams over several landed files, stopped and restarted, equal the batch jobs."""

from pyspark.sql import functions as F

from fixture import LANDED_AT, MOVIES, ddl, write_landed
from reelhouse.operators import matching
from reelhouse.plans.context import Run
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming import jobs


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, ddl(name)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_movie_stream_restart(spark, scratch):
    base = [(1, "A (2001)", "Drama", "movies/batch-0.csv", 2), (2, "B", None, "movies/batch-0.csv", 3),
            (None, "C", "x", "movies/batch-0.csv", 4), (3, " ", "x", "movies/batch-0.csv", 5)]
    update = [(1, "A fixed (2001)", "Drama", "movies/update-0.csv", 2), (4, "D", "y", "movies/update-0.csv", 3),
              (4, "D", "y", "movies/update-0.csv", 3)]
    landed = f"{scratch}/landed"
    wh = jobs.stream_store(spark, f"{scratch}/store")
    land(spark, landed, "movies", base)
    jobs.run_stream(jobs.read_stream(spark, landed, "movies"), jobs.movie_load_handler(wh), f"{wh.root}/_progress")
    land(spark, landed, "movies", update)
    jobs.run_stream(jobs.read_stream(spark, landed, "movies"), jobs.movie_load_handler(wh), f"{wh.root}/_progress")
    jobs.run_stream(jobs.read_stream(spark, landed, "movies"), jobs.movie_load_handler(wh), f"{wh.root}/_progress")
    got = {tuple(r) for r in wh.read("staged_movie").collect()}
    assert got == {(1, "A (2001)", "Drama", "movies/batch-0.csv", 2), (2, "B", None, "movies/batch-0.csv", 3),
                   (4, "D", "y", "movies/update-0.csv", 3)}
    reasons = sorted(r.reason for r in wh.read("quarantine_movie").collect())
    assert reasons == ["blank_title", "missing_id"]


def test_rating_stream_equals_batch(spark, scratch):
    root = write_landed(spark, f"{scratch}/batch")
    run = Run(spark, root)
    lines = run.ratings.orderBy("src_line").collect()
    landed = f"{scratch}/landed"
    write_landed(spark, landed)
    spark.read.parquet(f"{landed}/ratings.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/empty")
    wh = jobs.stream_store(spark, f"{scratch}/store")
    kept_movies = run.kept_movies
    streamed = f"{scratch}/stream_in"
    for chunk in (lines[:4], lines[4:]):
        spark.createDataFrame([tuple(r) for r in chunk], ddl("ratings")).coalesce(1).write.mode("append").parquet(
            f"{streamed}/ratings.parquet"
        )
        handler = jobs.rating_handler(wh, kept_movies, means=True, windows=True)
        jobs.run_stream(jobs.read_stream(spark, streamed, "ratings"), handler, f"{wh.root}/_progress")
    got = {(r.user_id, r.movie_id, r.rating, r.rating_ts) for r in wh.read("staged_rating").collect()}
    assert got == {tuple(r) for r in run.rating.collect()}
    means = {r.movie_id: (r.n, r.s10) for r in jobs.movie_means(wh).collect()}
    assert means[1] == (3, 120)
    windows = jobs.daily_windows(wh).collect()
    assert sum(w.ratings + w.dropped_late for w in windows) == 8


def test_small_files_share_a_batch(spark, scratch):
    root = write_landed(spark, f"{scratch}/landed")
    lines = spark.read.parquet(f"{root}/ratings.parquet")
    lines.repartition(4, "src_line").write.parquet(f"{scratch}/small/ratings.parquet")
    batches = []
    jobs.run_stream(jobs.read_stream(spark, f"{scratch}/small", "ratings"), lambda rows, number: batches.append(rows.count()), f"{scratch}/_all")
    assert batches == [lines.count()]
    batches.clear()
    jobs.run_stream(jobs.read_stream(spark, f"{scratch}/small", "ratings", 1), lambda rows, number: batches.append(rows.count()), f"{scratch}/_each")
    assert len(batches) > 1 and sum(batches) == lines.count()


def test_matching_follows_an_earlier_line_that_lands_later(spark, scratch):
    """Lines in reverse order, one replayed batch: outcomes and review queue equal those of the batch jobs."""
    titles = [(i, t, g) for i, t, g in MOVIES] + [(5, "Paper Harbor (1995)", "Comedy"), (1, "Kitez", None)]
    run = Run(spark, write_landed(spark, f"{scratch}/batch", movies=titles))
    lines = run.movies.orderBy(F.desc("src_line")).collect()
    wh = jobs.stream_store(spark, f"{scratch}/store")
    handle = jobs.movie_matching_handler(wh, run.catalog)
    for number, rows in enumerate((lines[:4], lines[4:], lines[4:])):
        handle(spark.createDataFrame(rows, ddl("movies")), number)
    rows = lambda df: sorted(map(repr, df.collect()))
    columns = ["movie_id", "outcome", "catalog_id", "score"]
    assert rows(jobs.matched_movies(wh).select(columns)) == rows(run.outcomes.select(columns))
    want = matching.review_queue(run.outcomes, run.movie_keys, run.catalog)
    assert rows(jobs.review_queue(wh)) == rows(want) and want.count() > 0
    assert wh.read("movie_match").count() == len(titles)  # both lines of movies 1 and 5, each once


def test_a_batch_reads_only_the_months_it_reaches(spark, scratch):
    """Two batches of one month each: the second one's rows come from its own folder."""
    run = Run(spark, write_landed(spark, f"{scratch}/batch"))
    wh = jobs.stream_store(spark, f"{scratch}/store")
    for number, ts in enumerate((1_000_000_000, 1_100_000_000)):
        row = (1, 1, 4.0, ts, f"ratings/{number}.csv", 2, LANDED_AT)
        new = jobs.merge_rating_batch(wh, spark.createDataFrame([row], ddl("ratings")), run.kept_movies, number)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert new.count() == 1 and "month" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert jobs.staged_ratings(wh).count() == 2


class Stopped(Exception):
    pass


def test_replayed_batches_change_nothing(spark, scratch, monkeypatch):
    """A stop after any write, then a replay, gives the same tables as the batch jobs; so do files out of order."""
    run = Run(spark, write_landed(spark, f"{scratch}/batch"))
    lines = run.ratings.orderBy(F.desc("src_line")).collect()
    wh = jobs.stream_store(spark, f"{scratch}/store")
    handle = jobs.rating_handler(wh, run.kept_movies.cache(), means=True, windows=True)
    batches = [spark.createDataFrame(lines[k : k + 5], ddl("ratings")) for k in (0, 5)]
    append, replace = Warehouse.append, Warehouse.replace
    for number, batch in enumerate(batches):
        for stop_after in range(1, 8):
            left = [stop_after]

            def stopping(write):
                def step(*args):
                    write(*args)
                    left[0] -= 1
                    if not left[0]:
                        raise Stopped

                return step

            monkeypatch.setattr(Warehouse, "append", stopping(append))
            monkeypatch.setattr(Warehouse, "replace", stopping(replace))
            try:
                handle(batch, number)
            except Stopped:
                continue
            break
        monkeypatch.setattr(Warehouse, "append", append)
        monkeypatch.setattr(Warehouse, "replace", replace)
        handle(batch, number)
    want = run.rating.collect()
    got = jobs.staged_ratings(wh).select("user_id", "movie_id", "rating", "rating_ts").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    sums = {}
    for r in want:
        n, t = sums.get(r.movie_id, (0, 0))
        sums[r.movie_id] = n + 1, t + int(r.rating * 10)
    assert {r.movie_id: (r.n, r.s10) for r in jobs.movie_means(wh).collect()} == sums
    assert sum(w.ratings + w.dropped_late for w in jobs.daily_windows(wh).collect()) == len(want)
