"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query of trigrams that any
match must contain. A batch of texts is an index segment: one pass over its bytes
gives the postings of the trigrams that the rules need, intersecting them leaves
candidate texts, and only these are searched. A rule without a mandatory trigram,
such as a bare run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import pieces

SPANS = "array<struct<kind:string,start:long,end:long>>"
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    kind: str
    regex: str
    accept: Callable[[re.Match], bool] = lambda m: True
    ignore_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
)
#: The rest of a private key: up to its END line, or where that is missing, its base64 lines.
_TO_END = r"(?:[^-]|-(?!----))*-----END [A-Z ]{0,40}PRIVATE KEY-----"
_KEY_LINES = r"(?:\s+[A-Za-z0-9+/]{40,}={0,2})+(?:\s*\n[A-Za-z0-9+/]+={0,2}(?=\s*(?:\n|\Z)))?"
#: Well-known credential formats beside the base rules.
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:{_TO_END}|{_KEY_LINES})?"),
    Rule("git_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
)


def required_strings(regex: str) -> list[set[str]]:
    """Sets of lower-case strings; any match contains one string of each set."""
    done: list[set[str]] = []

    def walk(tokens) -> set[str] | None:
        """All strings that ``tokens`` can match, or None if there are too many to list."""
        now: set[str] | None = {""}
        whole = True
        for op, value in tokens:
            name, part = str(op), None
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                part = walk(value[3])
            elif name == "BRANCH":
                mark = len(done)
                options = [walk(x) for x in value[1]]
                del done[mark:]  # what only one branch needs isn't required
                part = None if None in options else set().union(*options)
            elif name == "MAX_REPEAT":
                mark = len(done)
                part = walk(value[2])
                if value[0] == 0:
                    del done[mark:]
                if part is not None:
                    part = part | {""} if value[:2] == (0, 1) else part if value[:2] == (1, 1) else None
            joined = {a + b for a in now for b in part} if part is not None and len(part) * len(now) <= MOST_STRINGS else None
            if joined is None:
                done.append(now)
                now, whole = {""}, False
            else:
                now = joined
        if whole:
            return now
        done.append(now)
        return None

    rest = walk(regex_parser.parse(regex))
    return [s for s in [*done, rest] if s and min(map(len, s)) >= 3]


def trigrams(text: str) -> list[int]:
    b = text.encode()
    return [b[i] | b[i + 1] << 8 | b[i + 2] << 16 for i in range(len(b) - 2)]


class Scanner:
    """Finds the spans of all rules in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.regex, re.ASCII | re.IGNORECASE * r.ignore_case), required_strings(r.regex)) for r in rules]
        needed = sorted({t for _, _, query in self.rules for strings in query for s in strings for t in trigrams(s)})
        self.number = {t: i + 1 for i, t in enumerate(needed)}
        self.lookup = np.zeros(1 << 24, np.uint16)
        self.lookup[needed] = np.arange(1, len(needed) + 1)
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, column: pa.Array) -> np.ndarray:
        """For each trigram number, which texts hold it."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        held = np.zeros((len(self.number) + 1, len(column)), bool)
        if at[-1] - at[0] >= 3:
            b = self.lower[np.frombuffer(data, np.uint8)[at[0] : at[-1]]]
            found = self.lookup[b[:-2] | b[1:-1] << 8 | b[2:] << 16]
            where = np.flatnonzero(found)
            held[found[where], np.searchsorted(at - at[0], where, "right") - 1] = True
        return held

    def candidates(self, query: list[set[str]], held: np.ndarray) -> np.ndarray:
        out = np.ones(held.shape[1], bool)
        for strings in query:
            out &= np.any([np.all(held[[self.number[t] for t in trigrams(s)]], axis=0) for s in strings], axis=0)
        return out

    def scan(self, column: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Spans of each text by start, then in the order of the rules."""
        held, texts = self.postings(column), column.to_pylist()
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, (rule, regex, query) in enumerate(self.rules):
            for i in np.flatnonzero(self.candidates(query, held)):
                found[i] += [(m.start(), k, m.end()) for m in regex.finditer(texts[i] or "") if rule.accept(m)]
        return [[(self.rules[k][0].kind, start, end) for start, k, end in sorted(x)] for x in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters) of each row of ``docs``.

    Spans of one rule don't overlap; those of different rules may. A null or empty
    text has no spans. Rows that repeat stay, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for b in pieces(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in x] for x in scanner.scan(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")
