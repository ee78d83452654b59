"""Remote lookups through an injected transport, review export, CSV drops."""

import json
import random

from pyspark.sql import functions as F

from reelhouse.sources import remote


def test_fetch_retries_and_sends_each_request_once(spark, scratch):
    reqs = spark.createDataFrame(
        [("exact", "Kite", "2010"), ("exact", "Kite", "2010"), ("search", "Kite", None)],
        "kind string, q_title string, q_year string",
    )

    def make():
        # A made-up service: throttles the first call of each request, then answers.
        seen = set()

        def send(params):
            key = tuple(sorted(params.items()))
            if key not in seen:
                seen.add(key)
                return 429, '{"Response":"False","Error":"Request limit reached!"}'
            return 200, json.dumps({"Response": "True", "Title": params.get("t") or params.get("s")})

        return send

    replies = remote.fetch_replies(reqs, make, parallelism=2, backoff_s=0.0, pause_s=0.0).collect()
    assert len(replies) == 2
    assert all(r.http_status == 200 for r in replies)
    assert all("apikey" not in (r.body or "") for r in replies)


def test_query_params():
    assert remote.query_params("exact", "Kite", "2010") == {"t": "Kite", "y": "2010"}
    assert remote.query_params("exact", "Kite", None) == {"t": "Kite"}
    assert remote.query_params("search", "Kite", None) == {"s": "Kite"}


def test_csv_drop_reads_by_name(spark, scratch):
    from reelhouse.sources.landed import read_movies_csv

    path = f"{scratch}/movies.csv"
    with open(path, "w", encoding="utf-8") as f:
        # Columns reordered, and a quoted title holding quotes and a comma: made up for the test.
        f.write('genres,title,movieId\nDrama,"Say ""Hi"", Sam (2003)",7\nComedy,Kite (2010),5\n')
    rows = {r.movie_id: (r.title, r.genres, r.src_line) for r in read_movies_csv(spark, path).collect()}
    assert rows[7] == ('Say "Hi", Sam (2003)', "Drama", 2)
    assert rows[5][2] == 3
    assert read_movies_csv(spark, path).where(F.col("src_file").endswith("movies.csv")).count() == 2


def test_csv_ratings_keep_lines_across_splits_and_bad_ids(spark, scratch):
    from reelhouse.sources.landed import read_ratings_csv

    path = f"{scratch}/ratings.csv"
    with open(path, "w") as f:
        # The third line's ids are made up to be no numbers.
        f.write("userId,movieId,rating,timestamp\n1,1,4.0,10\nabc,x7,4.0,10\n" + "".join(f"{i},5,3.5,{i}\n" for i in range(4, 5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_ratings_csv(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_line = {r.src_line: r.user_id for r in rows}
    assert len(rows) == len(by_line) == 4998
    assert by_line == {2: 1, 3: None} | {i: i for i in range(4, 5000)}


def test_delivered_genre_links_use_the_ids_of_the_target(spark):
    from reelhouse.sources.jdbc import with_target_genres

    genres = "genre_id int, genre_name string"
    ours, target = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], genres), spark.createDataFrame([(1, "Comedy"), (9, "Drama")], genres)
    links = spark.createDataFrame([(5, 1), (5, 2), (6, 2)], "movie_id long, genre_id int")
    assert sorted(map(tuple, with_target_genres(links, ours, target).collect())) == [(5, 1), (5, 9), (6, 1)]
