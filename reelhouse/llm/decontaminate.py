"""Find benchmark items inside documents.

An item is found where a window of the document, as long as the item, has nearly the same
word shingles. Such a window must hold some of the item's shingles, so only windows that a
shared shingle lines up with an item are looked at. Each gets a SimHash fingerprint of 64
bits, to be compared with that of the item. Fingerprints are cut into one block more than the radius has bits: two fingerprints
within the radius agree in a whole block, so joining on blocks misses none of them. The
pairs that remain are compared exactly, each shingle weighted by how often it occurs.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of windows with a similarity of 0.8 differ in about 10 of 64 bits, and in over 20 once in thousands.
RADIUS = 20
_LANES = 0x0001000100010001


_SPACE = "' \\t\\n\\u000b\\f\\r'"
_WORDS = f"split(btrim(lower(text), {_SPACE}), '[ \\\\t-\\\\r]+')"


def _shingles() -> Column:
    """Hashes of all runs of five words of ``text`` in order; none for shorter texts."""
    run = ", ".join(f"w[i + {k}]" for k in range(SHINGLE_WORDS))
    none = "cast(array() as array<long>)"
    return F.expr(f"transform(array({_WORDS}), w -> if(size(w) < {SHINGLE_WORDS}, {none}, transform(sequence(0, size(w) - {SHINGLE_WORDS}), i -> xxhash64({run}))))[0]")


def _each_shingle(docs: DataFrame) -> DataFrame:
    """``doc_id``, place and hash of every shingle.

    The words and their next four neighbours stand side by side in one zipped array, so
    hashing runs in generated code for each row instead of a function for each element.
    """
    names = [f"w{k}" for k in range(SHINGLE_WORDS)]
    words = docs.select("doc_id", F.expr(_WORDS).alias("w0"))
    shifted = words.select("doc_id", "w0", *[F.expr(f"slice(w0, {k + 1}, size(w0))").alias(f"w{k}") for k in range(1, SHINGLE_WORDS)])
    zipped = shifted.select("doc_id", F.posexplode(F.arrays_zip(*names)).alias("at", "run")).where(f"run.{names[-1]} is not null")
    return zipped.select("doc_id", "at", F.xxhash64(*[f"run.{n}" for n in names]).alias("s"))


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """``fingerprint`` for each of ``keys`` from its ``shingles``: a bit is set if most shingles have it.

    Bits are counted four at a time, in the 16-bit lanes of one sum.
    """
    sums = [F.sum(F.shiftrightunsigned("s", k).bitwiseAND(F.lit(_LANES))).alias(f"b{k}") for k in range(16)]
    counted = windows.select(*keys, F.explode("shingles").alias("s")).groupBy(*keys).agg(F.count("*").alias("total"), *sums)
    out: Column = F.lit(0).cast("long")
    for k in range(16):
        for lane in range(4):
            most = F.shiftrightunsigned(f"b{k}", 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > F.col("total")
            out = out.bitwiseOR(F.when(most, F.shiftleft(F.lit(1).cast("long"), k + 16 * lane)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, out.alias("fingerprint"))


def _blocks(radius: int) -> Column:
    """Number and value of each of ``radius`` + 1 blocks of a fingerprint."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """The best window of each document (``doc_id``, ``text``) for each item (``item_id``, ``text``) that it holds.

    Returns ``doc_id``, ``item_id``, ``start`` (number of the window's first word),
    ``n_words`` and ``similarity`` (at least ``similarity``; of equal windows the first).
    A window at the end of a text may be shorter than the item.
    Letter case and white space don't matter. Items of fewer than five words, null texts
    and rows without an id are never found; repeated rows count once. Other columns are ignored.
    """
    known = items.where("item_id is not null").select("item_id", _shingles().alias("item")).where("size(item) > 0").distinct()
    known = staged(known, "items")
    places = known.select("item_id", F.size("item").alias("n"), F.posexplode("item").alias("offset", "s"))
    hits = _each_shingle(docs.where("doc_id is not null")).join(staged(places.distinct(), "item-shingles"), "s")
    windows = hits.select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "n", "item_id").distinct()
    wanted = staged(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "item_id")).alias("windows")), "windows")
    again = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "windows", _shingles().alias("all"))
    cut = again.select("doc_id", F.expr("inline(transform(windows, w -> struct(w.start as start, w.n as n, w.item_id as item_id, slice(all, w.start + 1, w.n) as shingles)))"))
    cut = staged(cut.where("size(shingles) > 0"), "window-shingles")
    window = ["doc_id", "start", "n", "item_id"]
    ours = _fingerprints(cut, window).select("*", F.inline(_blocks(radius)))
    theirs = _fingerprints(known.select("item_id", F.size("item").alias("n"), F.col("item").alias("shingles")), ["item_id", "n"])
    theirs = theirs.select("item_id", "n", F.inline(_blocks(radius)), F.col("fingerprint").alias("other"))
    near = ours.join(theirs, ["item_id", "n", "block", "value"]).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
    pairs = near.select(*window).distinct().join(cut, window).join(known, "item_id")
    count = lambda a: f"size(filter({a}, x -> x = s))"
    both = F.expr(f"aggregate(array_intersect(shingles, item), 0, (t, s) -> t + least({count('shingles')}, {count('item')}))")
    scored = pairs.withColumn("both", both).withColumn("similarity", F.col("both") / (F.size("shingles") + F.size("item") - F.col("both")))
    best = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), F.size("shingles").alias("n"))).alias("b"))
    return best.select("doc_id", "item_id", (-F.col("b.before")).alias("start"), (F.col("b.n") + SHINGLE_WORDS - 1).alias("n_words"), "b.similarity")
