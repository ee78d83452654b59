"""End to end on the hand-made input: every outcome, every report, every load rule."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture import write_landed
from reelhouse.plans import matching, reports, warehouse
from reelhouse.plans.context import Run


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_landed(spark, str(tmp_path_factory.mktemp("landed")))


def test_outcomes(spark, root):
    got = {r.movie_id: r.outcome for r in Run(spark, root).outcomes.collect()}
    assert got == {1: "exact", 3: "exact", 6: "exact", 4: "title", 2: "review_title", 5: "review_search", 7: "unmatched"}


def test_review_queue(spark, root):
    rows = {r.movie_id: r for r in matching.review_queue(spark, root).collect()}
    assert set(rows) == {2, 5}
    assert (rows[2].suggested_match, rows[2].year) == ("The Lantern", "1999")
    assert rows[2].score == pytest.approx(14 / 23)
    assert (rows[5].suggested_match, rows[5].year, rows[5].csv_title) == ("Kites", "2010", "Kite")
    assert rows[5].score == pytest.approx(8 / 9)


def test_reviewed_movies_are_not_enriched(spark, root):
    e = {r.movie_id: r for r in matching.apply_enrichment(spark, root).collect()}
    assert e[1].director == "Ada Reyes" and e[3].director == "N/A" and e[4].director == "Ada Reyes, Bo Lind"
    assert all(e[i].director is None and e[i].plot is None for i in (2, 5, 7))


def test_reports(spark, root):
    assert [tuple(r) for r in reports.top_rated_movie(spark, root).collect()] == [("Lantern, The (1999)", Decimal("4.50"))]
    assert [tuple(r) for r in reports.top_genres(spark, root).collect()] == [
        ("Sci-Fi", Decimal("4.50")),
        ("Drama", Decimal("4.20")),
        ("Comedy", Decimal("3.00")),
        ("(no genres listed)", Decimal("2.00")),
        ("Horror", Decimal("1.50")),
    ]
    assert [tuple(r) for r in reports.top_director(spark, root).collect()] == [("Ada Reyes", 2)]
    assert [tuple(r) for r in reports.rating_by_release_year(spark, root).collect()] == [
        (1995, Decimal("3.38")),
        (1999, Decimal("4.50")),
        (2001, Decimal("4.50")),
        (2010, Decimal("0.00")),
    ]


def test_pooled_title_before_limit(spark, root):
    from reelhouse.operators import reports as ops

    run = Run(spark, root)
    rep = ops.top_rated_movie(run.movie_plain, run.rating, k=10)
    assert {r.title: r.avg_rating for r in rep.collect()}["Paper Harbor (1995)"] == Decimal("3.38")


def test_load_counts_ids_and_idempotence(spark, root):
    run = Run(spark, root)
    wh = warehouse.new_warehouse(spark, "test-load")
    warehouse.load_all(wh, run)
    counts = {t: wh.count(t) for t in ["user_t", "movie", "genre", "movie_genre", "rating"]}
    assert counts == {"user_t": 3, "movie": 7, "genre": 6, "movie_genre": 9, "rating": 8}
    genres = [r.genre_name for r in wh.read("genre").orderBy("genre_id").collect()]
    assert genres == ["Drama", "Comedy", "(no genres listed)", "Sci-Fi", "Horror", "Musical"]
    ids = sorted(r.rating_id for r in wh.read("rating").collect())
    assert ids == list(range(1, 9))
    kept = {(r.user_id, r.movie_id, r.rating) for r in wh.read("rating").collect()}
    assert (1, 1, Decimal("4.0")) in kept and (1, 1, Decimal("1.0")) not in kept
    warehouse.load_all(wh, run)
    assert {t: wh.count(t) for t in counts} == counts


def test_delete_cascade(spark, root):
    run = Run(spark, root)
    wh = warehouse.new_warehouse(spark, "test-delete")
    warehouse.load_all(wh, run)
    warehouse.delete_rows(wh, "movie", wh.read("movie").where(F.col("movie_id") == 1))
    assert wh.count("rating") == 5 and wh.count("movie_genre") == 7 and wh.count("movie") == 6
    assert wh.count("user_t") == 3 and wh.count("genre") == 6
    for table, key, child in (("user_t", "user_id", "rating"), ("genre", "genre_id", "movie_genre")):
        gone = wh.read(child).agg(F.min(key)).first()[0]
        left = {t: wh.count(t) for t in ("user_t", "genre", "movie", "movie_genre", "rating")}
        left[table] -= 1
        left[child] -= wh.read(child).where(F.col(key) == gone).count()
        warehouse.delete_rows(wh, table, wh.read(table).where(F.col(key) == gone))
        assert {t: wh.count(t) for t in left} == left


def test_fill_missing_equals_full_load(spark, root):
    merged = {tuple(r) for r in warehouse.fill_missing_enrichment(spark, root).collect()}
    full = {tuple(r) for r in warehouse.load_movies(spark, root).collect()}
    assert merged == full


def test_reset_restarts_ids(spark, root):
    run = Run(spark, root)
    wh = warehouse.new_warehouse(spark, "test-reset")
    warehouse.load_all(wh, run)
    warehouse.reset(wh)
    assert all(wh.count(t) == 0 for t in ["user_t", "movie", "genre", "movie_genre", "rating", "match_state"])
    warehouse.load_all(wh, run)
    assert sorted(r.genre_id for r in wh.read("genre").collect()) == list(range(1, 7))
    assert min(r.rating_id for r in wh.read("rating").collect()) == 1
