"""Reports on small made-up ratings, with hot users and movies and groups of odd and even size."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from reelhouse.operators.reports import box_office_by_decade


def test_median_box_office(spark):
    texts = ["$1", " $1,000\t", "$3", "$20", "N/A", "$", "$,", "$1.5", "€5", "$1234567890123456", None, ""]
    rows = [(i, "1990s", t) for i, t in enumerate(texts)] + [(20, "1980s", "$5"), (21, "1980s", "$2"), (22, "1980s", "$9"), (23, "1970s", "N/A"), (24, None, "$7")]
    got = {x.decade: tuple(x)[1:] for x in box_office_by_decade(spark.createDataFrame(rows, "movie_id long, decade string, box_office string")).collect()}
    assert got == {"1990s": (12, 4, Decimal(1024), 11.5), "1980s": (3, 3, Decimal(16), 5.0), "1970s": (1, 0, None, None)}
