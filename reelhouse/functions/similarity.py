"""The matched-characters ratio used for review scores.

``2 M / (len(a) + len(b))`` where ``M`` comes from gestalt pattern matching
(Ratcliff and Obershelp): the longest common block, then recursively the
pieces to its left and right. The order of the arguments matters. Python's
``difflib.SequenceMatcher`` computes exactly this, including its rule that
characters very frequent in a long ``b`` do not start blocks, so the Arrow
batches are scored with it.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b).ratio()


@F.pandas_udf(DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="float64")


def title_ratio(a: Column, b: Column) -> Column:
    """Score ``b`` against ``a``; null when either is null."""
    return F.when(a.isNotNull() & b.isNotNull(), _ratio_udf(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))


# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
