"""Operators on small made-up texts, compared with plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reelhouse.llm import chat, decontaminate, exact_dedup, jaccard_join, pii, quality, secrets, substring_dedup

SPACE = "[\x20\x09-\x0d]+"
DOCS = "doc_id long, text string, keys string, id long"


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, repeats, runs of one word, nulls, empty and long ones."""
    r = random.Random(5)
    base = [" ".join(r.choice("abcdefghij") + r.choice("klmnop") for _ in range(60)) for _ in range(6)]
    rows = [None, "", " \n", "One two", "one TWO", "x " * 40, "x " * 55, "word " * 30_000]
    for _ in range(60):
        w = r.choice(base).split()
        for _ in range(r.randint(0, 4)):
            w[r.randrange(len(w))] = r.choice("qrst")
        rows.append(" ".join(w[r.randint(0, 3) :]))
    return [(i * 3, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in texts], DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeats_match_all_windows(docs, texts):
    first, want = {}, {}
    for i, t in sorted(texts):
        w = words_of(t)
        hit = {k + j for k in range(len(w) - 12) if first.setdefault(tuple(w[k : k + 13]), i) < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in hit)
        want[i] = len(w), len(hit), kept, hashlib.sha256(kept.encode()).hexdigest()
    got = substring_dedup.remove_repeats(docs, with_text=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept, r.kept_sha256) for r in got} == want


def test_exact_duplicates(spark):
    rows = [(5, "a b"), (3, "ab"), (1, "ab"), (2, None), (4, " "), (6, "abc"), (7, "a  b")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: (7, 4, False), 3: (7, 4, False), 1: (7, 4, False), 7: (7, 4, True), 2: (4, 2, False), 4: (4, 2, True), 6: (6, 1, True)}


def test_known_formats_match_the_plain_expressions():
    # Made-up strings of characters that occur in emails, addresses and numbers.
    r = random.Random(3)
    for _ in range(5000):
        text = "".join(r.choice("ab.@@-_%1 2+(0..é") for _ in range(r.randint(0, 40)))
        want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s, e) for k, s, e in pii.known_formats(text) if k == "email"] == want


def test_context_finds_unseen_identifiers(spark):
    # Made-up numbers: the last one fails the card checksum but stands where cards stand.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "5105105105105100", "4222222222222220", "6011111111111117"]
    rows = [(i, f"my card {c} please") for i, c in enumerate(cards)] + [(9, "my card 4111111111111112 please"), (10, None)]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in got[9].more] == [("card", 8, 24)] and not got[9].spans and not got[10].more


def test_words_around_a_number_find_other_ways_to_write_it(spark):
    # Made-up phone numbers: first with a plus sign, then without, then without and after another word.
    texts = [f"call +1 (017) 555-77{i}" for i in range(20, 60)] + [f"Call: (018) 555-77{i}, ok" for i in range(20, 26)]
    texts += [f"we dial (018) 555-77{i}." for i in range(20, 26)] + ["just dial 019 555.7713 now", "room 019 555.7714 now"]
    rows = list(enumerate(texts))
    got = {r.doc_id: [(x.kind, texts[r.doc_id][x.start : x.end]) for x in r.more] for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(got[i] for i in range(40)) and got[40] == got[46] == [("phone", "(018) 555-7720")]
    assert got[52] == [("phone", "019 555.7713")] and got[53] == []


def test_long_values_and_words_count_as_a_whole():
    # Made-up addresses that differ after 300 characters only, behind a word of 80 letters.
    word, name = "long" * 20, "x" * 300
    first, second = (next(pii.identifiers(f"mail {word} {name}{k}@example.com now", [])) for k in (1, 2))
    assert first["value"] != second["value"] and first["patterns"] == second["patterns"] == [f"{word} _", f"mail {word} _", "_ now"]


def test_secrets_come_from_candidates_only(spark):
    # Made-up credentials.
    rows = [(1, 'API_KEY = "abc123xyz" and AKIA' + "A1" * 9), (2, "é " + "0f" * 12), (3, None), (4, "token: abc")]
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 0, 20), ("access", 26, 48)], 2: [("hex", 2, 26)], 3: [], 4: []}
    assert secrets.required_strings("[0-9a-f]+") == []


def test_private_key_is_covered_to_its_end(spark):
    # Made-up keys: whole, cut off before the END line, and a BEGIN line alone.
    begin, body = "-----BEGIN RSA PRIVATE KEY-----", "\n" + "QxZ+" * 16 + "\n" + "Qx/Z" * 16 + "\nQxZ="
    keys = [f"{begin}{body}\n-----END RSA PRIVATE KEY-----", begin + body, begin]
    rows = [(i, f"see {k}\nand more text") for i, k in enumerate(keys)]
    got = {r.doc_id: [(x.start, x.end) for x in r.spans if x.kind == "private_key"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [(4, 4 + len(k))] for i, k in enumerate(keys)}


def test_chat_layouts_and_round_trip(spark):
    # Made-up chat turns that look like markup.
    text = "\\### </turn> &lt; <turn user>"
    rows = [(1, [("user", text), ("assistant", text)], None, None), (2, None, text, "ok"), (3, None, None, None)]
    records = spark.createDataFrame(rows, "id int, messages array<struct<role:string,content:string>>, prompt string, response string")
    chats = chat.format_chats(chat.canonical_turns(records, "id"))
    got = {r.id: r for r in chats.select("id", chat.read_turns("formatted").alias("t"), chat.read_loss_text("formatted", "loss_mask").alias("loss")).collect()}
    assert [tuple(x) for x in got[1].t] == [("user", text), ("assistant", text)] and got[1].loss == text
    assert [tuple(x) for x in got[2].t] == [("user", text), ("assistant", "ok")] and got[2].loss == "ok"
    assert got[3].t is None


def test_items_are_found_with_small_changes(spark):
    item = " ".join(f"w{i}" for i in range(40))
    changed = item.replace("w2 ", "other ")
    rows = [(1, "start " + item.upper() + " end"), (2, changed), (3, " ".join(f"w{i}" for i in range(12))), (4, None), (None, item)]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {(1, 7, 1), (2, 7, 0)}


def test_quality_on_held_out_texts(spark):
    r = random.Random(2)
    line = lambda good: " ".join(r.choice(["river", "stone", "light"]) if good else r.choice(["$$$", "BUY!!", "###"]) for _ in range(20))
    rows = [(i, line(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, truth int")
    scored = quality.score_quality(docs, docs.where("doc_id < 200").selectExpr("doc_id", "truth as quality")).where("doc_id >= 200").collect()
    assert all((x.score >= 0.5) == bool(x.truth) for x in scored if x.truth is not None) and all(0 <= x.score <= 1 for x in scored)
