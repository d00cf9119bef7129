"""Language model: the lattice against all segmentations, and scores against plain counts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitalspark.llm import language_model as lm


def every_cut(text, scores):
    if not text:
        return 1.0
    return sum(math.exp(scores[text[:i]]) * every_cut(text[i:], scores) for i in range(1, len(text) + 1) if text[:i] in scores)


def test_lattice_sums_all_segmentations():
    pieces = [lm.START, lm.START + "a", "a", "b", "ab", "ba", "aba", "bb"]
    scores = {p: -0.3 * i - 1 for i, p in enumerate(pieces)}
    for word in ("", "a", "abab", "bbabaab"):
        assert math.isclose(lm.Lattice(scores).log_probability(word), math.log(every_cut(lm.START + word, scores)))
    assert -1e6 < lm.Lattice(scores).log_probability("é" * 5000) < -5000


@pytest.mark.parametrize("frequent", [1e-9, 0.05])
def test_scores_equal_plain_counts(spark, monkeypatch, frequent):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["The the cat", "a cat\tsat\n", None, "", "É é x the", "the " * 50, "unseen word the", "x" * 2000, "a cat\tsat\n"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    train = [i for i in range(len(texts)) if i != 6]
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i in train for w in tokens[i])
    total, lattice = sum(counts.values()), lm.Lattice(lm.piece_scores(path))
    rows = lm.score_texts(docs, path, train=F.col("doc_id") != 6).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        left = 0.75 * len(counts) / total
        model = sum(
            math.log10(max(counts[w] - 0.75, 0) / total + left * math.exp(p)) if (p := lattice.log_probability(w.decode())) > -600 or counts[w] else math.log10(left) + p / math.log(10)
            for w in own
        )
        assert math.isclose(r.base_score, base, abs_tol=1e-9) and math.isclose(r.score, model, rel_tol=1e-9)


def test_rows_keep_their_scores_after_a_shuffle(spark):
    """Rows whose order changes from one reading to the next, with columns named like those used inside."""
    rows = [(i, f"word{i % 50} " * (i % 7 + 1), i, str(i)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row bigint, kept string").repartition(7).dropDuplicates(["doc_id"])
    scored = lm.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), train=F.lit(True)).collect()
    assert len(scored) == 2000
    assert all(r.n_tokens == r.doc_id % 7 + 2 and r.row == r.doc_id and r.kept == str(r.doc_id) for r in scored)
