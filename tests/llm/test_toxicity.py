"""Toxicity: the automaton against plain edit distances, learning on made-up words, context and odd rows."""

from __future__ import annotations

import random
import time

from vitalspark.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_equals_plain_distances():
    rng = random.Random(2)
    terms = {"abcdef": [1, 1, 1], "abcd": [1, 1, 1], "bcdefaabbccd": [1, 1, 1], "ffeedd": [1, 1, 1]}
    lexicon = toxicity.Lexicon(terms)
    words = ["", "a", *("".join(rng.choices("abcdef", k=rng.randint(1, 6))) for _ in range(3000))]
    for term in terms:
        for _ in range(300):
            letters = list(term)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "f"])
            words.append("".join(letters) + rng.choice(["", "", "ee"]))
    for word in words:
        fits = [(0, -len(t), t) for t in terms if word.startswith(t)]
        fits += [(d, -len(t), t) for t in terms if 0 < (d := distance(word, t)) <= toxicity.allowed_edits(t)]
        assert lexicon.look_up(word) == ((min(fits)[2], min(fits)[0]) if fits else None), word


def test_learned_terms_find_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "tur", "pe", "sh"], k=rng.randint(1, 4)))
    bad = ["grumblex", "zorkling", "vexo"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        words = [word() for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(bad) + rng.choice(["", "en", "s,"])
        rows.append((i, " ".join(words), 9))
        labels.append((i, int(i % 4 == 0)))
    odd = [(900, None, 9), (901, "", 9), (902, "what a grumbblex you are", 9), (903, 'they said "grumblex" once', 9), (None, "Zorkling!", 9)]
    docs = spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, score int")
    marks = spark.createDataFrame([x for x in labels if x[0] % 3] + [(900, 1), (901, None), (902, None)], "doc_id long, toxic int")
    lexicon = toxicity.fit(docs, marks)
    assert all(any(term.startswith(b[:4]) for b in bad) for term in lexicon.terms)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, label in labels)
    assert got[900] == got[901] == 0 and got[902] >= 0.5 and got[903] < 0.5 and got[None] >= 0.5


def test_without_toxic_labels_all_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    lexicon = toxicity.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, lexicon).first().score == 0


def test_long_text_of_hits_takes_linear_time():
    lexicon = toxicity.Lexicon({"grimble": [0.9, 0.5, 0.5]})  # a made-up word
    start = time.monotonic()
    assert lexicon.score("grimble " * 100_000) > 0.99
    assert time.monotonic() - start < 20
