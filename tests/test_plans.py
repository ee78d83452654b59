"""Plan shape: no all-pairs joins in matching, Python only where it must run."""

import os
import re

from reelhouse.plans.context import Run


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_has_no_cartesian_join(spark, data_dir):
    run = Run(spark, os.path.join(data_dir, "sf0.001"))
    from reelhouse.operators import matching

    for df in (matching.search_titles(run.movie_keys, run.catalog), run.outcomes, matching.catalog_similar_pairs(run.catalog)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reports_run_without_python(spark, data_dir):
    from reelhouse.operators import reports

    run = Run(spark, os.path.join(data_dir, "sf0.001"))
    for df in (reports.top_genres(run.rating, run.movie_genre, run.genre), reports.user_activity(run.rating)):
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_prunes_columns(spark, data_dir):
    from reelhouse.operators import cleaning, reports

    run = Run(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(cleaning.clean_ratings(run.ratings, run.kept_movies))
    assert "landed_at" in text  # validation needs every landed column
    text = plan_text(reports.rating_value_histogram(run.rating))
    assert "landed_at" not in text and "movie_id" not in text  # reports start from the kept lines
    text = plan_text(run.catalog.select("title"))
    assert "director" not in text.split("ReadSchema")[-1]


def test_csv_lines_are_not_shuffled(spark, scratch):
    from reelhouse.sources.landed import read_ratings_csv

    spark.createDataFrame([(1, 2, 3.5, 4)], "userId long, movieId long, rating double, timestamp long").write.csv(f"{scratch}/ratings", header=True)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large file
    try:
        text = plan_text(read_ratings_csv(spark, f"{scratch}/ratings"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_only_stored_columns_are_numbered(spark):
    from reelhouse.operators.loading import load_ratings
    from reelhouse.sources.warehouse import TABLE_SCHEMAS

    kept = spark.sql("SELECT 1L user_id, 2L movie_id, 3.5 rating, timestamp_ntz'2020-01-01' rating_ts, 'a' src_file, 1L src_line, 0L ts, now() landed_at")
    assert "landed_at" not in plan_text(load_ratings(kept, spark.createDataFrame([], TABLE_SCHEMAS["rating"])))


def test_rows_with_hardly_repeated_keys_are_shuffled_before_they_are_summed(spark, data_dir):
    from reelhouse.operators import cleaning, reports

    run = Run(spark, os.path.join(data_dir, "sf0.001"))
    for df, keys in (
        (reports.user_genre_profile(run.rating, run.movie_genre, run.genre), ("user_id", "genre_id")),
        (cleaning.rating_line_fates(run.ratings, run.kept_movies, run.kept_lines), ("src_file", "src_line")),
    ):
        shuffle = rf"Exchange hashpartitioning\({keys[0]}#\d+L?, {keys[1]}#\d+L?, \d+\), (\w+)"
        assert re.findall(shuffle, plan_text(df)) == ["REPARTITION_BY_NUM"]


def test_ranking_streams_pairs_past_users_and_movies(spark):
    from pyspark.sql import functions as F

    from reelhouse.operators.ranking import _through_users

    pairs = spark.createDataFrame([(1, 2, 1)], "user_id long, movie_id long, n long")
    steps = spark.createDataFrame([(2, 0.5)], "movie_id long, step double")
    text = plan_text(_through_users(pairs, 10.0, steps, back=F.col("n") * F.col("step")))
    assert "SortMergeJoin" not in text and text.count("ShuffledHashJoin") == 2
