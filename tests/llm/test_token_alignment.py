"""Token groups and link counts against plain versions that use both tokenizers on whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitalspark.llm import token_alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made up: odd spacing, special tokens' strings, letters outside both vocabularies, and long runs without a common end.
TEXTS = [
    None, "", " ", "\n", "Hello world", "Hello  world \n again ", "<|endoftext|> and </s> <0x41>", "▁ is not a space", "naïve 東京タワー 🙂🙂 x",
    "=" * 3000, "a" * 999 + " b", "tab\tand\x1cother gaps   wide", "Hello world Hello world", "z̯̰ " * 40, "Hello world", "0123456789 " * 500,
]


def plain_groups(text, left, right):
    """The groups of one text as pairs of id lists, from the ends of all tokens."""
    if not text:
        return []
    byte_of = token_alignment.letter_bytes()
    a, b = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
    tokens = [bytes(byte_of[c] for c in left.id_to_token(i)) for i in a]
    pieces = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(tokens) == b"".join(pieces) == f" {text}".encode():
        return []
    ends = [np.cumsum([len(t) for t in side]) for side in (tokens, pieces)]
    cuts = [np.searchsorted(side, np.intersect1d(*ends)) + 1 for side in ends]
    return [(a[i:k], b[j:m]) for i, k, j, m in zip([0, *cuts[0]], cuts[0], [0, *cuts[1]], cuts[1])]


@pytest.fixture(scope="module")
def groups():
    left, right = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    left.encode_special_tokens = True
    return [plain_groups(t, left, right) for t in TEXTS]


def written(found):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)


def test_common_ends_follow_shifts():
    rng = np.random.default_rng(5)
    for keep in (0.2, 0.6, 0.95):
        ends = np.arange(1, 2000)
        a, b = ([*ends[rng.random(len(ends)) < keep].tolist(), 2000] for _ in range(2))
        both = np.intersect1d(a, b)
        expected = list(zip((np.searchsorted(a, both) + 1).tolist(), (np.searchsorted(b, both) + 1).tolist()))
        assert token_alignment.common_ends(a, b) == expected


@pytest.mark.parametrize("long_group", [2, 1 << 12])
def test_groups_equal_plain_ones(spark, groups, monkeypatch, long_group):
    monkeypatch.setattr(token_alignment, "LONG_GROUP", long_group)
    with open(PATHS[0], encoding="utf-8") as tokenizer, open(PATHS[1], "rb") as model:
        aligner = token_alignment.Aligner(tokenizer.read(), model.read())
    for text, expected in zip(TEXTS, groups):
        found, counts, pairs, times = aligner.align(text)
        assert found == written(expected)
        links = Counter()
        for a, b in expected:
            links.update({(x, y): n * m for x, n in Counter(a).items() for y, m in Counter(b).items()} if len(a) * len(b) > 1000 else [(x, y) for x in a for y in b])
        assert dict(zip(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()), times.tolist())) == links
        assert counts == (sum(len(a) for a, _ in expected), sum(len(b) for _, b in expected), len(expected), sum(links.values()))


@pytest.mark.parametrize("frequent", [3, 1 << 20])
def test_link_counts_equal_plain_ones(spark, groups, monkeypatch, frequent):
    """With few frequent pairs, most counts come from the join. A repeated row counts twice, and a null id stays."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    kept = [i for i, t in enumerate(TEXTS) if len(t or "") < 1000]
    rows = [(i, TEXTS[i], "x") for i in kept] + [(None, TEXTS[4], "y")]
    links = [Counter((x, y) for a, b in groups[i] for x in a for y in b) for i in [*kept, 4]]
    counts = Counter(pair for found in links for pair in found)
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = []
    for (doc_id, text, _), found in zip(rows, links):
        own = groups[TEXTS.index(text)]
        best = sum(n for pair, n in found.items() if counts[pair] == most[pair[0]])
        digest = hashlib.sha256(written(own).encode()).hexdigest() if own else ""
        expected.append((doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(found.values()), best, sum(n * counts[p] for p, n in found.items()), digest))
    got = token_alignment.link_report(spark.createDataFrame(rows, "doc_id bigint, text string, row string"), *PATHS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert token_alignment.link_report(spark.createDataFrame([], "doc_id bigint, text string"), *PATHS).collect() == []
