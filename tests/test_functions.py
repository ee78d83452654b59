from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.similarity import ratio, title_ratio
from reelhouse.functions.text import (
    WHITESPACE,
    decade_label,
    genre_tokens,
    normalize_title,
    release_year,
    split_title_year,
    strip_ws,
    title_grams,
)
from reelhouse.functions.values import epoch_to_timestamp_ntz, rating_in_range, rounded_mean, to_rating

TITLES = [
    ("Paper Harbor (1995)", "Paper Harbor", "1995", 1995, "1990s"),
    ("Paper Harbor (1995) ", "Paper Harbor", "995)", 1995, "1990s"),
    ("Nine Doors (Neuf Portes) (2001)", "Nine Doors (Neuf Portes)", "2001", 2001, "2000s"),
    ("(500) Kites (2009)", "(500) Kites", "2009", 2009, "2000s"),
    ("Signal (1984) (2010)", "Signal (1984)", "2010", 1984, "1980s"),
    ("Long Road (2006-2007)", "Long Road", "2007", None, None),
    ("Echo (TV)", "Echo", " (TV", None, None),
    ("(a)", "", "(a", None, None),
    ("Quiet Orbit", "Quiet Orbit", None, None, None),
]


def test_title_parsing(spark):
    df = spark.createDataFrame([(t[0],) for t in TITLES], "title string")
    q_title, q_year = split_title_year(F.col("title"))
    rows = df.select(
        "title", q_title.alias("q"), q_year.alias("y"), release_year(F.col("title")).alias("ry")
    ).withColumn("d", decade_label(F.col("ry"))).collect()
    got = {r.title: (r.q, r.y, r.ry, r.d) for r in rows}
    for title, q, y, ry, d in TITLES:
        assert got[title] == (q, y, ry, d), title


def test_whitespace_is_python_strip(spark):
    text = WHITESPACE + "a b" + WHITESPACE
    assert spark.range(1).select(strip_ws(F.lit(text))).first()[0] == text.strip()


def test_normalize_and_grams(spark):
    df = spark.createDataFrame([("Star-Crossed: Two",), ("A - B",), ("ab",), ("",), ("Dream Dream",)], "t string")
    rows = df.select("t", normalize_title(F.col("t")).alias("n")).withColumn("g", title_grams(F.col("n"))).collect()
    got = {r.t: (r.n, sorted(r.g)) for r in rows}
    assert got["Star-Crossed: Two"][0] == "starcrossed two"
    assert got["A - B"][0] == "a  b"
    assert got["ab"] == ("ab", ["ab"])
    assert got[""] == ("", [])
    assert got["Dream Dream"][1] == sorted({"dre", "rea", "eam", "am ", "m d", " dr"})


def test_genre_tokens_keep_empty_and_case(spark):
    df = spark.createDataFrame([("a||b|",), ("   ",), (None,), ("Drama| drama",)], "g string")
    rows = [r[0] for r in df.select(genre_tokens(F.col("g"))).collect()]
    assert rows == [["a", "", "b", ""], None, None, ["Drama", " drama"]]


@pytest.mark.parametrize(
    "value, stored, ok",
    [(0.0, "0.0", True), (5.0, "5.0", True), (4.25, "4.3", True), (5.04, "5.0", True), (5.05, None, False),
     (-0.5, None, False), (100.0, None, False), (float("nan"), None, False)],
)
def test_rating_rounding_and_range(spark, value, stored, ok):
    row = spark.createDataFrame([(value,)], "r double").select(
        rating_in_range(F.col("r")).alias("ok"), to_rating(F.col("r")).alias("d")
    ).first()
    assert row.ok == ok
    if ok:
        assert row.d == Decimal(stored)


def test_rounded_mean_is_exact(spark):
    # 1.005 exactly: ten ratings summing to 10.05 would need hundredths, so use
    # 200 ratings: 199 of 1.0 and one of 2.0 -> 201 / 200 = 1.005 -> 1.01.
    df = spark.createDataFrame([(2010, 200), (31, 10), (30, 10)], "s10 long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s10"), F.col("n"))).collect()]
    assert got == [Decimal("1.01"), Decimal("0.31"), Decimal("0.30")]


def test_epoch_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        v = spark.range(1).select(epoch_to_timestamp_ntz(F.lit(1000000000)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == "2001-09-09 01:46:40"


@pytest.mark.parametrize(
    "a, b, score",
    [("tide", "diet", 0.25), ("diet", "tide", 0.5), ("ORBIT", "orbit", 0.0), ("quiet orbit", "quiet orbit ii", 22 / 25), ("", "", 1.0)],
)
def test_ratio_examples(spark, a, b, score):
    assert ratio(a, b) == pytest.approx(score)
    got = spark.createDataFrame([(a, b)], "a string, b string").select(title_ratio(F.col("a"), F.col("b"))).first()[0]
    assert got == pytest.approx(score)
