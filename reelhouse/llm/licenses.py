"""Licences that texts name: in identifier tags and in notice phrases.

An Aho-Corasick automaton finds all tags and phrases in one pass over the lower-cased words
of a text. A tag such as ``SPDX-License-Identifier:`` is followed by an expression of
licence identifiers, joined by ``with``, ``and`` and ``or`` in this order of binding. A
shunting-yard parser evaluates it: of an ``or`` the reader may pick the freer side, of an
``and`` both sides hold, and an exception after ``with`` loosens a copyleft licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.words import pieces

# How much a licence restricts the use of a text, from 0 (no licence found) to 1.
ANY_USE, KEEP_NOTICE, SHARE_CHANGES, SHARE_ALL, LIMITED_USE = 0.2, 0.4, 0.6, 0.8, 1.0

# Phrases with a fixed meaning of their own; every place that holds one is reported.
BASE_NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Families of licences. Identifiers start with the label; a version or variant may follow.
FAMILIES = {
    "mit": KEEP_NOTICE,
    "apache": KEEP_NOTICE,
    "bsd": KEEP_NOTICE,
    "isc": KEEP_NOTICE,
    "zlib": KEEP_NOTICE,
    "bsl": KEEP_NOTICE,
    "cc-by": KEEP_NOTICE,
    "cc0": ANY_USE,
    "0bsd": ANY_USE,
    "unlicense": ANY_USE,
    "lgpl": SHARE_CHANGES,
    "mpl": SHARE_CHANGES,
    "epl": SHARE_CHANGES,
    "cddl": SHARE_CHANGES,
    "gpl": SHARE_ALL,
    "agpl": SHARE_ALL,
    "eupl": SHARE_ALL,
    "gfdl": SHARE_ALL,
    "cc-by-sa": SHARE_ALL,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
}

# Phrases of licence notices, as words without punctuation.
NOTICES = BASE_NOTICES | {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl",
    "released into the public domain": "unlicense",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "european union public licence": "eupl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
}

# Words before an expression. After the first two, an unknown identifier counts as well.
TAGS = {"spdx license identifier": True, "license expression": True, "license": False, "licence": False}

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_AFTER_TAG = re.compile(rb"[\"']?[ \t]*[:=][ \t]*[\"']?")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9.+-]+)")
_BINDING = {"or": 1, "and": 2, "with": 3}

Terms = tuple[frozenset[str], float]


def terms_of(identifier: str) -> Terms | None:
    """Label and restriction of a licence identifier such as ``GPL-2.0-or-later``; none if it isn't known."""
    parts = identifier.lower().rstrip("+").split("-")
    for n in range(len(parts), 0, -1):
        label = "-".join(parts[:n])
        if label in FAMILIES:
            return frozenset([label]), FAMILIES[label]
    return None


def _combined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        return left[0], SHARE_CHANGES if left[1] == SHARE_ALL else left[1]
    return left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])


def evaluate(text: bytes, start: int = 0, any_identifier: bool = True) -> Terms | None:
    """Labels and restriction of the longest expression at ``start``; none if there is none.

    An unknown identifier is its own label and restricts fully; without ``any_identifier``
    it ends the expression. So does everything else that doesn't fit: an operator without a
    right side is left out, and open brackets are closed.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def apply(least: int) -> None:
        while operators and operators[-1] != "(" and _BINDING[operators[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append(_combined(operators.pop(), left, right))

    operand_next = True
    while token := _TOKEN.match(text, start):
        word, start = token[1].decode(), token.end()
        if operand_next and word == "(":
            operators.append(word)
        elif operand_next:
            exception = bool(operators) and operators[-1] == "with"
            found = terms_of(word) or ((frozenset([word.lower()]), LIMITED_USE) if any_identifier or exception else None)
            if word == ")" or word.lower() in _BINDING or found is None:
                break
            values.append(found)
            operand_next = False
        elif word == ")" and "(" in operators:
            apply(0)
            operators.pop()
        elif word.lower() in _BINDING:
            apply(_BINDING[word.lower()])
            operators.append(word.lower())
            operand_next = True
        else:
            break
    if operand_next:  # what ends in an operator or a bracket has no right side
        while operators and (last := operators.pop()) == "(":
            pass
    for operator in reversed([o for o in operators if o != "("]):
        right, left = values.pop(), values.pop()
        values.append(_combined(operator, left, right))
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *TAGS]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes) -> tuple[int, list[tuple[str, int]], set[str], float]:
    """Number of words; base phrases with their first word; labels; restriction."""
    normal = re.sub(rb" +", b" ", b" " + text.translate(_LOWER) + b" ")
    n_words = normal.count(b" ") - 1
    places, tags, at, word = [], [], 0, -1
    for last, phrase in _automaton().iter(normal.decode("latin-1")):
        word, at = word + normal.count(b" ", at, last + 1), last + 1
        size = phrase.count(" ") + 1
        (tags if phrase in TAGS else places).append((word - size, -size, phrase))
    labels, restriction, end = {BASE_NOTICES[p] for _, _, p in places if p in BASE_NOTICES}, 0.0, -1
    for start, size, phrase in sorted(places):
        if start - size > end:  # a phrase inside a longer one says nothing by itself
            end = start - size
            labels.add(NOTICES[phrase])
            restriction = max(restriction, FAMILIES[NOTICES[phrase]])
    words, passed = _WORD.finditer(text), 0
    for last, phrase in sorted({(start - size - 1, phrase) for start, size, phrase in tags}):
        if last < passed:
            continue
        stop = next(islice(words, last - passed, None)).end()
        passed = last + 1
        colon = _AFTER_TAG.match(text, stop)
        any_identifier = any(TAGS[p] for s, z, p in tags if s - z - 1 == last)
        terms = evaluate(text, colon.end(), any_identifier) if colon else None
        if terms:
            labels |= terms[0]
            restriction = max(restriction, terms[1])
    return n_words, sorted((p, s) for s, _, p in places if p in BASE_NOTICES), labels, restriction


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("phrase", pa.string()), ("start", pa.int64())])
    for b in pieces(batches, "text"):
        rows = [scan(t or b"") for t in b.column("text").cast(pa.binary()).to_pylist()]
        places = [[{"phrase": p, "start": s} for p, s in r[1]] for r in rows]
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array(places, pa.list_(place)), pa.array([sorted(r[2]) for r in rows], pa.list_(pa.string())), pa.array([r[3] for r in rows], pa.float64())]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], ["doc_id", "n_words", "places", "labels", "restriction"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the licences that its text names.

    Returns ``doc_id``; ``n_words``; ``places``, the base phrases with the number of their
    first word; ``labels``, sorted, of everything found; and ``restriction``, that of the
    strictest find, 0 without any. A null or empty text has no words and no finds. Repeated
    rows are returned as often as they occur; other columns are ignored.
    """
    schema = "doc_id long, n_words long, places array<struct<phrase:string,start:long>>, labels array<string>, restriction double"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_scanned, schema)
