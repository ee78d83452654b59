"""Boilerplate lines: what a large share of a host's pages repeat.

A line's share is the number of different pages of its host that hold it, divided by
the host's number of different pages. Exact copies of a page count as one page. The
first page that holds a boilerplate line keeps it, so a text that many near copies share
stays whole in one of them, and a site's menu stays on one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import staged

RATIO = 0.05  # a site-wide line is often on a tenth of the pages, give or take
LEAST_PAGES = 5


def boilerplate_lines(docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """For each ``host`` its boilerplate ``lines``: the hash of each and the smallest ``doc_id`` that holds it.

    These are on at least ``least_pages`` pages and on more than ``ratio`` of the
    host's pages, so their number per host is at most a page's mean number of lines
    divided by ``ratio``. Blank lines never count.
    """
    lines = F.expr("array_distinct(transform(filter(split(text, '\\n'), x -> trim(x) != ''), x -> xxhash64(x)))")
    pages = (
        docs.where("source is not null")
        .groupBy(F.col("source").alias("host"), F.xxhash64("text").alias("page"))
        .agg(F.first(lines).alias("lines"), F.min(F.col("doc_id").cast("long")).alias("id"))
    )
    total = pages.groupBy("host").agg(F.count("*").alias("pages"))
    held = pages.select("host", "id", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("held"), F.min("id").alias("first"))
    frequent = held.where(F.col("held") >= least_pages).join(total, "host").where(F.col("held") > ratio * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_list(F.struct("line", "first")).alias("lines"))


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` without the boilerplate lines of their ``source``, but for each line's first page; every row stays.

    ``lines_removed`` counts the dropped lines (any column of that name is replaced).
    A text that loses all lines becomes empty. A null text, and any text without a
    source, stays as it is. The first page has the smallest ``doc_id``; rows that repeat
    its id and text all keep the line, rows without an id never do. Other columns pass
    through, and an empty table gives an empty one.
    """
    known = staged(boilerplate_lines(docs.select("doc_id", "source", "text"), ratio, least_pages), "boilerplate")
    known = known.select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    columns = [c for c in docs.columns if c != "lines_removed"]
    unwanted = F.expr("transform(filter(_lines, x -> not coalesce(x.first = cast(doc_id as long), false)), x -> x.line)")
    kept = F.expr("if(_unwanted is null, null, filter(split(text, '\\n'), x -> not array_contains(_unwanted, xxhash64(x))))")
    joined = docs.select(*[F.col(f"`{c}`") for c in columns]).join(known, F.col("source") == F.col("_host"), "left").withColumn("_unwanted", unwanted).withColumn("_kept", kept)
    removed = F.coalesce(F.size(F.split("text", "\n")) - F.size("_kept"), F.lit(0)).cast("long")
    text = F.coalesce(F.array_join("_kept", "\n"), F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in columns], F.when(F.col("_kept").isNotNull(), removed).otherwise(0).cast("long").alias("lines_removed"))
