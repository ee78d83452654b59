"""Review decisions, the exported queue, deletes with references and the fate of landed lines, on the made-up warehouse."""

from __future__ import annotations

from fixture import RATINGS, write_landed
from compare import rows_of_spark
from reelhouse.plans import matching, staging, warehouse
from reelhouse.plans.context import Run


def test_decisions_enrich_movies_and_empty_the_queue(spark, scratch):
    run, wh = Run(spark, write_landed(spark, scratch)), warehouse.new_warehouse(spark, "test-decisions")
    warehouse.run_day(wh, run)
    before = {r.movie_id: r for r in wh.read("movie").collect()}
    state = {r.movie_id: r for r in wh.read("match_state").collect()}
    queue = sorted(r.movie_id for r in wh.read("review").collect())
    assert queue == [2, 5] and state[5].outcome == "review_search"

    decide = lambda rows: warehouse.apply_decisions(wh, spark.createDataFrame(rows, "movie_id long, accepted boolean"), run.catalog)
    decide([(1, False), (99, True), (5, None)])  # not in doubt, unknown, undecided
    assert {r.movie_id: r for r in wh.read("match_state").collect()} == state and wh.count("review") == 2

    decide([(5, True), (2, False)])
    after = {r.movie_id: r for r in wh.read("movie").collect()}
    assert (after[5].director, after[5].plot, after[5].title) == ("Cy Oda", "Wind.", before[5].title)
    assert {k: v for k, v in after.items() if k != 5} == {k: v for k, v in before.items() if k != 5}
    assert wh.count("review") == 0 and wh.read("match_state").where("outcome = 'accepted'").count() == 1
    stored = {t: (wh._versions(t), rows_of_spark(wh.read(t))) for t in wh.schemas}
    decide([(5, False)])  # decided already
    warehouse.run_day(wh, run)
    assert {t: (wh._versions(t), rows_of_spark(wh.read(t))) for t in wh.schemas} == stored


def test_exported_queue_reads_back(spark, scratch):
    root = write_landed(spark, scratch)
    want = rows_of_spark(Run(spark, root).review.select("csv_title", "suggested_match", "year", "score"))
    assert rows_of_spark(matching.review_queue_export(spark, root)) == want and len(want) == 2


def test_empty_queue_exports_nothing(spark, scratch):
    assert matching.review_queue_export(spark, write_landed(spark, scratch, movies=[(1, "Paper Harbor (1995)", None)])).count() == 0


def test_deleted_users_and_genres_take_their_rows_along(spark, scratch):
    ratings = [*RATINGS, (10, 1, 4.0, 1000000000), (20, 1, 4.0, 1000000000), (20, 3, 1.0, 1000000500)]
    got = warehouse.delete_user_genre_cascade(spark, write_landed(spark, scratch, ratings=ratings)).collect()
    assert {r.table_name: (r.rows_removed, r.rows_left) for r in got} == {"user_t": (2, 3), "genre": (1, 5), "movie": (0, 7), "movie_genre": (1, 8), "rating": (3, 8)}


def test_every_landed_line_has_one_fate(spark, scratch):
    root = write_landed(spark, scratch, ratings=[*RATINGS, (None, 1, 4.0, 5), (7, 99, 4.0, 5), (7, 1, 9.0, 5)])
    lines = spark.read.parquet(f"{root}/ratings.parquet")
    lines.unionByName(lines.where("src_line in (2, 12)")).write.parquet(f"{scratch}/twice/ratings.parquet")
    spark.read.parquet(f"{root}/movies.parquet").write.parquet(f"{scratch}/twice/movies.parquet")
    got = {r.table_name: tuple(r)[2:] for r in staging.landing_reconciliation(spark, f"{scratch}/twice").collect()}
    assert got == {"movie": (7, 0, 0, 0, 7), "rating": (14, 2, 3, 1, 8)}
