"""Packed sequences of made-up texts, compared with the tokenizer's own ids."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm.jobs import word_tokenizer_file
from reelhouse.llm.packing import pack

SCHEMA = "doc_id long, text string, length string, part int"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    words = ["River,", "stone.", "x1y2", "don't", "über", "naïve;", "(ok)", "...", "a,b", "数据", "1,000.5", "END."]
    rows = [None, "", " \n\t", "one", "One two.", "long " * 3000]
    return rows + [r.choice([" ", "\n", "  "]).join(r.choice(words) for _ in range(r.randint(0, 150))) for _ in range(120)]


@pytest.mark.parametrize("size, windows", [(64, 4), (4096, 32)])
def test_every_token_is_packed_once(spark, texts, size, windows):
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pack(docs, word_tokenizer_file(), size=size, windows=windows, keep_ids=True).collect():
        assert p.ids == want[p.doc_id][p.start : p.start + p.length] and p.doc_tokens == len(want[p.doc_id])
        assert p.length > 0 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        documents[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts, ends in [(documents, {i: len(x) for i, x in want.items()}), (sequences, None)]:
        for key, found in parts.items():
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
            assert at == ends[key] if ends else at <= size
    assert len(documents) == len(texts)
    assert len(sequences) <= 1.1 * sum(map(len, want.values())) / size + 2


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(1, "a b", "", 0), (1, "a b", "", 0), (None, "c", "", 0)]
    got = pack(spark.createDataFrame(rows, SCHEMA), word_tokenizer_file()).collect()
    assert sorted((p.doc_id or 0, p.length) for p in got) == [(0, 2), (1, 3), (1, 3)] and len({(p.sequence_id, p.offset) for p in got}) == 3
    assert pack(spark.createDataFrame([], SCHEMA), word_tokenizer_file()).count() == 0
