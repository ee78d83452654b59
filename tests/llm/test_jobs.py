"""Digests of the jobs and the whole pipeline, on made-up documents, compared with plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from reelhouse.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits(text)))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up texts of pieces that look like personal data, credentials or their beginnings."""
    r = random.Random(12)
    parts = ["a.b@c-d.org", "@", "x@y", "10.0.0.255", "1.2.3.256", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-45.67", "+1 2", "0", "-", " ", " ", "\n", "é"]
    parts += ["Password: 'hunter22'", "api_key=", "SECRET", "token = abc", "AKIA" + "Q1" * 8, "AKIA12", "0123456789abcdef" * 2, "deadbeef", '"', ":", "ſecret=longenough"]
    rows = [(i, "".join(r.choice(parts) for _ in range(r.randint(0, 30)))) for i in range(400)] + [(900, None), (901, ""), (902, " \t")]
    rows += [(1000 + i, t) for i, t in rows[:40]] + [(2000 + i, f" {t} " if t else t) for i, t in rows[:20]]
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, dict(rows)


def spans(text, rules):
    return [(k, m.start(), m.end()) for k, rule, fits in rules for m in re.finditer(rule, text or "", re.ASCII) if fits(m)]


def joined(found):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in found)


def test_personal_data_in_known_formats(spark, root):
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(m[0])),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
    ]
    want = {i: spans(t, rules) for i, t in root[1].items()}
    got = {r.doc_id: r for r in jobs.personal_data(spark, root[0]).collect()}
    assert set(got) == set(want) and {k for x in want.values() for k, _, _ in x} == {r[0] for r in rules}
    for i, found in want.items():
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == tuple(sum(k == r[0] for k, _, _ in found) for r in rules)
        assert got[i].base_sha256 == sha(joined(found)) and {*joined(found).split(",")} - {""} <= {*got[i].spans.split(",")}


def test_secrets_in_known_formats(spark, root):
    name = "(?i:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", name + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    order = [r[0] for r in rules]
    want = {i: sorted(spans(t, rules), key=lambda x: (x[1], order.index(x[0]))) for i, t in root[1].items()}
    got = {r.doc_id: r for r in jobs.leaked_secrets(spark, root[0]).collect()}
    assert set(got) == set(want) and {k for x in want.values() for k, _, _ in x} == set(order)
    for i, found in want.items():
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(k == x for k, _, _ in found) for x in order)
        assert got[i].base_sha256 == sha(joined(found)) and {*joined(found).split(",")} - {""} <= {*got[i].spans.split(",")}


def test_equal_texts(spark, root):
    groups = {}
    for i, t in root[1].items():
        groups.setdefault(re.sub("[ \t-\r]", "", t or ""), []).append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], sha(t)) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in jobs.identical_documents(spark, root[0]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want


def test_conversations_in_order(spark):
    # Made-up chat turns: out of order, empty, null and full of markup.
    rows = [(1, 1, "assistant", "&lt;</turn>\n"), (1, 0, "user", "<turn user>"), (1, 2, "user", None), (1, 3, "assistant", "ok&amp;"), (2, 0, "assistant", "")]
    got = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    turns = [("user", "<turn user>"), ("assistant", "&lt;</turn>\n"), ("user", ""), ("assistant", "ok&amp;")]
    assert (got[1].n_turns, got[1].turns_sha256) == (4, sha("".join(f"{r}\n{t}\n" for r, t in turns)))
    assert (got[1].loss_chars, got[1].loss_sha256) == (19, sha("&lt;</turn>\nok&amp;"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, sha("assistant\n\n"), 0)
    assert jobs.chat_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def write_corpus(spark, path, rows, labels, items):
    spark.createDataFrame(rows, DOCUMENTS + ", score string, keys int").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_drops_what_each_stage_finds(spark, scratch):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghijklmnoprstu") for _ in range(6))
    story = lambda: " ".join(word() for _ in range(50))
    good = [story() for _ in range(200)]
    junk = [" ".join(r.choice(["$$$", "BUY!!", "###"]) for _ in range(50)) for _ in range(100)]
    item = story()
    texts = [f"same menu on all pages\n{t}" for t in good] + junk + [good[0] + " more", good[1], f"{story()} {item} {story()}"]
    rows = [(i, t, "en", "site", len(t), "own", 1) for i, t in enumerate(texts)]
    labels = [(i, int(i < 200), 0) for i in range(300)] + [(5, None, None), (None, 1, 0)]
    path = write_corpus(spark, scratch, rows + [rows[3]], labels, [(1, item), (2, None)])

    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.staged(stage(spark, docs, path), "test-stage")
        assert out.columns == docs.columns
        docs, kept[name] = out, {x.doc_id: x for x in out.collect()}
    stories = set(range(200))
    assert set(kept["quality classifier"]) == stories | {300, 301, 302}
    assert all(x.text == (texts[i] if i in (0, 300, 301, 302) else good[i]) and x.n_chars == len(x.text) for i, x in kept["line dedup"].items())
    assert set(kept["near duplicates"]) == stories | {302} and set(kept["benchmark decontamination"]) == stories
    assert {x.doc_id for x in corpus_pipeline.run(spark, path).collect()} == stories


def test_pipeline_without_documents(spark, scratch):
    assert corpus_pipeline.run(spark, write_corpus(spark, scratch, [], [], [])).count() == 0
