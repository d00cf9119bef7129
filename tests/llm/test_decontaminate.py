"""Benchmark passages, exact and edited, against a plain edit-distance search."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from vitalspark.llm import decontaminate as d


def nearest(item: bytes, text: bytes) -> int:
    """Smallest edit distance between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, b in enumerate(item, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (b != c)))
        row = new
    return min(row)


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        rng.choice([lambda: letters.insert(at, "z"), lambda: letters.pop(at), lambda: letters.__setitem__(at, "y")])()
    return "".join(letters)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    passage = lambda n: " ".join(word() for _ in range(n))
    items = [(i, passage(12)) for i in range(6)] + [(6, "short"), (7, None), (8, ""), (9, "exactly8")]
    rows = [(0, None), (1, ""), (2, passage(80)), (3, "it holds exactly8, so"), (4, items[0][1].upper().replace(" ", ",  "))]
    for i in range(40):
        text = edited(rng, items[i % 6][1], i % 12)
        rows.append((10 + i, f"{passage(rng.randint(0, 60))} {text} {passage(rng.randint(0, 60))}"))
    docs = spark.createDataFrame(rows + [(4, rows[4][1])], "doc_id long, text string").withColumnRenamed("text", "text")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in d.find_items(docs, benchmark).collect()}
    expected = {}
    for key, text in rows:
        for item, body in items:
            octets = d.folded(body or "")
            if len(octets) >= d.Q:
                edits = nearest(octets.tobytes(), d.folded(text or "").tobytes())
                if edits <= min(int(d.EDIT_SHARE * len(octets)), (len(octets) - d.Q) // d.Q):
                    expected[key, item] = edits
    assert found == expected and len(found) > 15
    kept = {r.doc_id for r in d.without_items(docs, benchmark).collect()}
    assert kept == {k for k, _ in rows} - {k for k, _ in expected}


def test_alignment_gives_the_place():
    item, region = (np.frombuffer(x, np.uint8) for x in (b"abcdefghij", b"xxabcdXefghijyy"))
    assert d.align(item, region, -2, 6, 2) == (2, 13, 1)
    assert d.align(item, np.frombuffer(b"xxabcdefg", np.uint8), -2, 6, 3) == (2, 9, 3)
    assert d.align(item, region, 4, 6, 1) is None


def test_repeated_letters_need_little_memory():
    items = d.Items([(1, "a" * 1000), (2, "a" * 500 + "b" * 500)])
    tracemalloc.start()
    found = items.matches("a" * 10_000 + "b" * 480)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {(key, edits) for key, _, _, edits in found} == {(1, 0), (2, 20)} and peak < 150 << 20


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert d.find_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_rows_with_null_or_repeated_ids_are_judged_by_their_text(spark):
    item = "a passage that belongs to a benchmark"
    rows = [(None, f"here is {item}"), (None, "a clean text"), (1, item), (1, "another clean text"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = d.without_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[1], rows[3], rows[4]} and len(kept) == 3
