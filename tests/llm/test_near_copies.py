"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from vitalspark.llm import near_copies as n


def runs(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_registers_estimate_the_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 44, 80, dtype=np.uint64), rng.integers(0, 1 << 44, (400, 20), dtype=np.uint64)
    items = np.concatenate([np.concatenate([shared + np.uint64(97 * (i // 2)), own[i]]) for i in range(400)])
    found = n.signatures(np.repeat(np.arange(400), 100), items, np.ones(len(items)), 400)
    assert abs((found[::2] == found[1::2]).mean() - 80 / 120) < 0.02


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    texts = [None, "", " \n", "one", "one", "two words", "two  words\n", "a b c d e", "a b c d e", "same " * 50, "same " * 60]
    for size in (1, 1, 2, 5, 60):
        base = [word() for _ in range(120)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(120)] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:60] + [word() for _ in range(60)]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, copies int")
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    sets = [runs(t or "") for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    rows = n.near_copy_groups(docs).collect()
    assert {r.doc_id: r.group_id for r in rows} == {i: root(i) for i in range(len(texts))} and len(rows) == len(texts)
    assert all(r.copies == sum(root(i) == r.group_id for i in range(len(texts))) for r in rows)
    assert {r.doc_id for r in n.without_near_copies(docs).collect()} == {root(i) for i in range(len(texts))}


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x y"), (1, "x y"), (None, "x y"), (2, "z")], "doc_id long, text string")
    assert sorted(r.copies for r in n.near_copy_groups(docs).collect()) == [1, 3, 3, 3]
    assert n.near_copy_groups(docs.where("false")).count() == 0
    assert sorted(r.text for r in n.without_near_copies(docs).collect()) == ["x y", "z"]
    assert n.without_near_copies(docs.where("doc_id = 1")).count() == 1


def test_similar_pages_of_one_template_are_all_compared(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    template, texts = [word() for _ in range(100)], []
    for i in range(80):
        own = [word() for _ in range(17)]
        texts += [" ".join(template + own)] + [" ".join(template + own[:-2] + [word()])] * (i < 10)
    listed = next(n._list_runs([pa.record_batch({"text": texts})])).to_pydict()
    nodes, short = listed["node"], listed["runs"]
    pairs = n._remaining_pairs(
        spark.createDataFrame(list(zip(nodes, map(bytearray, short))), "node long, runs binary"),
        spark.createDataFrame([(x, x) for x in nodes], "node long, group long"),
    ).collect()
    sets = dict(zip(nodes, map(runs, texts)))
    similar = {frozenset(p) for p in combinations(nodes, 2) if len(sets[p[0]] & sets[p[1]]) >= 0.8 * len(sets[p[0]] | sets[p[1]])}
    found = {frozenset((r.a, r.b)) for r in pairs}
    assert len(similar) == 10 and similar <= found and len(found) < 100


def test_marks_keep_all_similar_sets_and_few_others():
    rng = np.random.default_rng(2)
    pairs = []
    for size in [1, 2, 5, 40, 64, 65, 130, 500, 3000] * 20:
        for drop in (0.0, 0.05, 0.1, 0.3, 1.0):
            left = np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32))
            own = rng.integers(0, 1 << 32, int(drop * size), dtype=np.uint32)
            pairs.append((left, np.unique(np.concatenate([left[len(own) :], own]))))
    marks = [pd.Series([n.parity_marks(p[i]) for p in pairs]) for i in (0, 1)]
    kept = n.can_be_similar.func(*marks, pd.Series([len(a) + len(b) for a, b in pairs]))
    similar = [len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for a, b in pairs]
    assert all(k for k, s in zip(kept, similar) if s) and 300 < sum(similar) < len(pairs)
    assert sum(k and not s for k, s in zip(kept, similar)) < 0.02 * len(pairs)
