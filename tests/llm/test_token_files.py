"""Token files: exact round trip against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitalspark.llm import token_files

# Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "two  spaces and more \n lines\n\n end ", "word <|endoftext|> inside", "  lead", "tab\t x \tx",
    "it's we'll  'tis 12 345", "éà \U0001f600 ß漢字 漢字", "again " * 40_000, "a" * 3000, "again again a",
]


@pytest.fixture()
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 31, token_files.BLOCK_IDS, 2 * token_files.BLOCK_IDS + 5])
def test_planes_give_the_ids_back(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
    assert np.array_equal(token_files.from_planes(token_files.to_planes(ids)), ids)


def test_documents_come_back_in_order(spark, vocabulary, monkeypatch):
    docs = [(7 * i % 13, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[6], "again"), (None, "no id", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, part string").repartition(3)
    got = token_files.encode_and_read(df, vocabulary).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    left = [(d, t) for d, t, _ in docs]
    assert [r.doc_id for r in got] == sorted((d for d, _ in left), key=lambda d: -1 if d is None else d)
    for r in got:
        assert r.start == start
        same = []
        for d, t in left:
            ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
            if d == r.doc_id and (len(ids), zlib.crc32(ids.tobytes())) == (r.n_tokens, r.ids_crc32):
                same.append((d, t))
        assert same, r
        left.remove(same[0])
        start += r.n_tokens
    assert not left


def test_no_documents(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.encode_and_read(empty, vocabulary).count() == 0
