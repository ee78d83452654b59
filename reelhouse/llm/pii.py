"""Personal data in texts: known formats, and identifiers found through their context.

Emails, IP addresses, card and phone numbers of known formats are the seeds. Every token
that could be one of these, loosely judged by its characters, stands in patterns: the one
or two words before it, and those after it. Patterns and values form a graph. In each round
a pattern is as reliable for a kind as the values it holds that could be of that kind. The
values of reliable patterns are finds, and count as seeds in the next round.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import staged
from reelhouse.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long>>"
ROUNDS = 3
LEAST_SEEDS = 5
RELIABLE = 0.8

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*[0-9@][^ \t-\r]*(?:(?<=[0-9)]) [(0-9][0-9()./-]*[\"',;:!?\]}>]*(?![^ \t-\r]))*")
_LABEL = re.compile(r"[^0-9@]*[:=](?=[^:=])")
_WORD = re.compile(r"\w+")
_LIKE_IP = re.compile(r"[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,7}")
_LIKE_NUMBER = re.compile(r"[0-9 ()+./-]+")
_EDGE = "\"'.,;:!?()[]{}<>*#$%&|"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches that don't overlap, found from the at signs so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Spans by kind, then start."""
    found = [("email", *x) for x in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def possible_kinds(token: str) -> list[str]:
    """The kinds that ``token`` could be of by its characters alone."""
    if "@" in token:
        return ["email"]
    if _LIKE_IP.fullmatch(token):
        return ["ip"]
    digits = sum(map(str.isdigit, token)) if _LIKE_NUMBER.fullmatch(token) else 0
    return ["card"] * (12 <= digits <= 19) + ["phone"] * (7 <= digits <= 15)


class Context:
    """The words of a text, to look up which stand around a token."""

    def __init__(self, text: str):
        self.text, spans = text, [m.span() for m in _WORD.finditer(text)]
        self.starts, self.ends = [s for s, _ in spans], [e for _, e in spans]

    def _words(self, first: int, last: int) -> list[str]:
        return [self.text[s:e].lower() for s, e in zip(self.starts[max(first, 0) : last], self.ends[max(first, 0) : last])]

    def patterns(self, start: int, end: int) -> list[str]:
        """The one and two words before a token, and those after it."""
        stop, begin = bisect_right(self.ends, start), bisect_left(self.starts, end)
        before, after = self._words(stop - 2, stop), self._words(begin, begin + 2)
        return [f"{' '.join(before[-n:])} _" for n in range(1, len(before) + 1)] + [f"_ {' '.join(after[:n])}" for n in range(1, len(after) + 1)]


def identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Identifier-like tokens with their patterns, possible kinds, and the kind where a known format overlaps them."""
    context = None
    for m in _TOKEN.finditer(text):
        token = m[0].rstrip(_EDGE)
        end = m.start() + len(token)
        label = _LABEL.match(token)
        token = token[label.end() if label else 0 :].lstrip(_EDGE.replace("(", ""))
        start = end - len(token)
        kind = next((k for k, s, e in known if s < end and start < e), None)
        kinds = sorted({*possible_kinds(token), *([kind] if kind else [])})
        if kinds:
            context = context or Context(text)
            yield {"patterns": context.patterns(start, end), "value": hashlib.sha256(token.encode()).hexdigest(), "kinds": kinds, "kind": kind, "start": start, "end": end}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    token = pa.struct([("patterns", pa.list_(pa.string())), ("value", pa.string()), ("kinds", pa.list_(pa.string())), *span])
    for b in pieces(batches, "text"):
        spans, tokens = [], []
        for text in b.column("text").to_pylist():
            known = known_formats(text or "")
            spans.append([dict(zip(("kind", "start", "end"), x)) for x in known])
            tokens.append(list(identifiers(text or "", known)))
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, pa.list_(pa.struct(span))), pa.array(tokens, pa.list_(token))], ["doc_id", "spans", "tokens"])


def confident_finds(tokens: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS, reliable: float = RELIABLE) -> DataFrame:
    """``value`` and ``kind`` of what no format covers but reliable patterns hold, from ``tokens`` (``patterns``, ``value``, ``kinds``, ``kind``)."""
    each = tokens.select(F.explode("patterns").alias("pattern"), "value", "kinds", F.col("kind").alias("known"))
    each = each.select("pattern", "value", F.explode("kinds").alias("kind"), "known")
    edges = staged(each.groupBy("pattern", "value", "kind").agg(F.max("known").alias("known")), "pattern-values")
    seeds = edges.where("known is not null").groupBy("value").agg(F.max("known").alias("kind")).withColumn("belief", F.lit(1.0))
    sizes = edges.groupBy("pattern", "kind").agg(F.count("*").alias("size"))
    belief = seeds
    for _ in range(rounds):
        held = edges.join(belief, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("belief").alias("sum"), F.count("*").alias("seeds"))
        scored = held.where(F.col("seeds") >= least_seeds).join(sizes, ["pattern", "kind"]).withColumn("score", F.col("sum") / F.col("size"))
        spread = edges.join(scored.where(F.col("score") >= reliable).select("pattern", "kind", "score"), ["pattern", "kind"])
        best = spread.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).select("value", "best.kind", F.col("best.score").alias("belief"))
        found = staged(best.join(seeds, "value", "left_anti"), "finds")
        belief = seeds.unionByName(found)
    return found.select("value", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` of known formats and ``more`` spans of values found through patterns (kind, start, end in characters).

    Spans are ordered by kind and start. A null or empty text has none. Ids should be
    unique: rows that repeat an id share its further spans. Other columns are ignored.
    """
    scanned = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, f"doc_id long, spans {SPANS}, tokens array<struct<patterns:array<string>,value:string,kinds:array<string>,kind:string,start:long,end:long>>"), "identifiers")
    tokens = scanned.select("doc_id", F.inline("tokens"))
    new = tokens.where("kind is null").select("doc_id", "value", "start", "end").join(confident_finds(tokens), "value")
    more = new.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("more"))
    return scanned.select("doc_id", "spans").join(more, "doc_id", "left").withColumn("more", F.coalesce("more", F.expr(f"cast(array() as {SPANS})")))
