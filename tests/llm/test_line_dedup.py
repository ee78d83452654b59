"""Boilerplate lines on small made-up pages, compared with a plain version."""

from __future__ import annotations

import random
from collections import defaultdict

from reelhouse.llm.line_dedup import drop_boilerplate

PAGES = "doc_id long, text string, source string"


def cleaned(spark, rows, schema=PAGES):
    return {r.doc_id: (r.text, r.lines_removed) for r in drop_boilerplate(spark.createDataFrame(rows, schema)).collect()}


def plainly(rows, ratio=0.05, least=5):
    pages, holders = defaultdict(set), defaultdict(dict)
    for i, text, host in rows:
        if host is not None:
            pages[host].add(text)
            for line in (text or "").split("\n"):
                if line.strip(" "):
                    holders[host, line].setdefault(text, []).append(i)
    common = {k: min(i for ids in v.values() for i in ids) for k, v in holders.items() if len(v) >= least and len(v) > ratio * len(pages[k[0]])}
    out = {}
    for i, text, host in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if common.get((host, x), i) == i]
        out[i] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    return out


def test_equals_a_plain_version(spark):
    r = random.Random(4)
    lines = [f"line {i}" for i in range(40)] + ["", "  ", "menu é", "menu é", "menu é"]
    rows = [(i, "\n".join(r.choice(lines) for _ in range(r.randint(0, 9))), r.choice(["a", "a", "b", None])) for i in range(300)]
    rows += [(i, rows[i % 7][1], "a") for i in range(300, 340)] + [(400, None, "a"), (401, "menu é", None)]
    assert cleaned(spark, rows) == plainly(rows)


def test_site_of_menus_keeps_its_stories_and_one_menu(spark):
    menu = "\n".join(f"menu entry {k} with a few more words" for k in range(10))
    got = cleaned(spark, [(i, f"{menu}\nstory {i}", "a") for i in range(60)])
    assert got == {i: (f"{menu}\nstory 0", 0) if i == 0 else (f"story {i}", 10) for i in range(60)}


def test_one_of_many_near_copies_stays_whole(spark):
    page = [f"sentence {k} of the page" for k in range(12)]
    copies = [(i, "\n".join(f"edit {i}" if k == i % 12 else x for k, x in enumerate(page)), "a") for i in range(30)]
    others = [(100 + i, f"story {i}", "a") for i in range(60)]
    got = cleaned(spark, copies + others)
    assert got[0] == (copies[0][1], 0) and all(got[i] == (t, 0) for i, t, _ in others)
    assert all("edit" in got[i][0] for i in range(30))


def test_line_on_a_tenth_of_the_pages_is_boilerplate(spark):
    rows = [(100 * k + i, ("notice\n" if i % 10 == 0 else "") + f"story {k} {i}", f"host {k}") for k in range(3) for i in range(60)]
    got = cleaned(spark, rows)
    assert sum(n for _, n in got.values()) == 15 and all(got[100 * k][0].startswith("notice") for k in range(3))


def test_odd_tables(spark):
    schema = PAGES + ", lines_removed string, `a.b` int"
    assert drop_boilerplate(spark.createDataFrame([], schema)).count() == 0
    rows = [(i, f"menu\n{i}", "a", "x", 1) for i in range(9)] + [(0, "menu\n0", "a", "x", 1), (None, "menu\nn", "a", "x", 1)]
    out = drop_boilerplate(spark.createDataFrame(rows, schema))
    assert out.columns == ["doc_id", "text", "source", "a.b", "lines_removed"]
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in out.collect())
    assert got == [(-1, "n"), (0, "menu\n0"), (0, "menu\n0")] + [(i, str(i)) for i in range(1, 9)]
