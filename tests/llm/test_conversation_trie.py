"""The prefix trie against one built turn by turn. All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from vitalspark.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(turns, silent=()):
    """Every node's report, from dictionaries of whole prefixes."""
    talks = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in talks.items()} | {c: () for c in silent if c not in talks}
    members, children, leaves, saved, found = defaultdict(list), defaultdict(list), {}, {}, set()
    for c, sequence in whole.items():
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
        ends = ",".join(str(c) for c in sorted(members[p]) if whole[c] == p)
        above = min(members[p[:-1]]) if p else None
        found.add((min(members[p]), len(p), above, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def report(spark, turns, silent=()):
    rows = trie.numbered(trie.turn_digests(spark.createDataFrame(turns, SCHEMA)))
    convs = spark.createDataFrame([(c,) for c in silent], "conv_id bigint")
    return [tuple(r) for r in trie.trie_report(rows, convs).collect()]


ODD = [
    (1, 0, "user", "Hello", "x"), (1, 1, "bot", "Hi", "x"),
    (2, 0, "user", "Hello", "x"), (2, 1, "bot", "Hi", "x"), (2, 2, "user", "Über", None),
    (3, 5, "user", "Hello", "x"), (3, 9, "bot", "Ho", "x"),
    (4, None, "user", "Hello", "x"), (4, 0, "bot", "Hi", "x"),
    (5, None, None, None, "x"), (5, None, None, None, "x"),
    (6, 1, "", "", "x"), (6, 1, "", "", "x"),
    (None, 1, "user", "Nobody", "x"),
    (-7, 0, "userHello", "", "x"),
]


def test_odd_turns_match_plain_trie(spark):
    got = report(spark, ODD, [2, 8, 9, None])
    assert len(got) == len(set(got)) and set(got) == plain_trie(ODD, [2, 8, 9])


@pytest.mark.parametrize("block_bits", [2, 12])
def test_long_and_common_conversations(spark, monkeypatch, block_bits):
    """Long conversations whose running totals span blocks, beside many copies of a few short ones."""
    monkeypatch.setattr(trie, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(trie, "COMMON", 4)
    turns = [(c, t, "user", "ab"[t % 2] * (1 + t % 3) if t < 40 + c else f"own {c}", "x") for c in (0, 1, 2) for t in range(60)]
    turns += [(c, t, "user", "ab"[t % 2] * (1 + t % 3), "x") for c in range(10, 60) for t in range(c % 4)]
    assert sorted(report(spark, turns)) == sorted(plain_trie(turns))


def test_no_conversations(spark):
    assert report(spark, [], []) == []
    (root,) = report(spark, [], [4, 3])
    assert root == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())
