"""Licence finds in small made-up texts, compared with a plain search, and the expression parser."""

from __future__ import annotations

import random
import re

import pytest

from reelhouse.llm import jobs
from reelhouse.llm.licenses import ANY_USE, BASE_NOTICES, KEEP_NOTICE, LIMITED_USE, SHARE_ALL, SHARE_CHANGES, evaluate, find_licenses


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        ("MIT", "mit", KEEP_NOTICE),
        ("Apache-2.0 OR GPL-3.0-or-later", "apache gpl", KEEP_NOTICE),
        ("Apache-2.0 AND GPL-3.0-or-later", "apache gpl", SHARE_ALL),
        ("CC0-1.0 or MIT and GPL-2.0+", "cc0 gpl mit", ANY_USE),
        ("(CC0-1.0 or MIT) and GPL-2.0+", "cc0 gpl mit", SHARE_ALL),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", "gpl mit", SHARE_CHANGES),
        ("CC-BY-NC-4.0", "cc-by-nc", LIMITED_USE),
        ("LicenseRef-Own", "licenseref-own", LIMITED_USE),
        ("((MIT OR (GPL-3.0", "gpl mit", KEEP_NOTICE),
        ("MIT AND (", "mit", KEEP_NOTICE),
        ("MIT) AND GPL-3.0", "mit", KEEP_NOTICE),
        ("MIT files here", "mit", KEEP_NOTICE),
        ("AND MIT", None, None),
        ("", None, None),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", KEEP_NOTICE),
    ],
)
def test_expressions(text, labels, restriction):
    assert evaluate(text.encode()) == (None if labels is None else (frozenset(labels.split()), restriction))


def test_places_equal_a_plain_search(spark):
    r = random.Random(3)
    words = ["MIT", "license", "Apache", "general", "PUBLIC", "License", "é", "2", "the"]
    texts = ["".join(r.choice(words) + r.choice([" ", "-", "\n", ", ", "_", "\x7f"]) for _ in range(r.randint(0, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "mit license " * 20_000), (5, texts[5])]
    want = []
    for i, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((p, k) for p in BASE_NOTICES for k in range(len(found)) if found[k : k + len(p.split())] == p.split())
        want.append((i, len(found), places))
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.n_words, [tuple(p) for p in x.places]) for x in got) == sorted(want)
    assert all({BASE_NOTICES[p.phrase] for p in x.places} <= set(x.labels) for x in got)


def test_tags_and_notices(spark):
    texts = [
        "// SPDX-License-Identifier: MIT OR LicenseRef-Own\nint x;",
        'name = "x"\nlicense = "Apache-2.0"\n',
        "License: see below. The license = unknown",
        "the GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0.",
        "no licence",
    ]
    got = {x.doc_id: (",".join(x.labels), x.restriction) for x in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: ("licenseref-own,mit", KEEP_NOTICE), 1: ("apache", KEEP_NOTICE), 2: ("", 0.0), 3: ("gpl,lgpl", SHARE_CHANGES), 4: ("cc-by-nc", LIMITED_USE), 5: ("", 0.0)}


def test_job_sums_up_places(spark, scratch):
    rows = [(1, "Apache License and MIT license, MIT License"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {x.doc_id: tuple(x)[1:] for x in jobs.licensed_documents(spark, scratch).collect()}
    assert got == {1: (7, 3, 0, 5, "apache,mit", "apache,mit", KEEP_NOTICE), 2: (0, 0, None, None, "", "", 0.0)}
