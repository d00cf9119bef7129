"""Quality ledger: measurements against a plain count, policies and ablation."""

from __future__ import annotations

import re
from collections import Counter

from vitalspark.llm import quality

# Texts made up for the test.
TEXTS = [
    None, "", "  \n\t ", "one", "a b c a b c", "x y\nx y\n\nx y ", "a a a a a", "é#\u00a0b $ |x|\r\nq",
    "p q r s p q r t q r s", "word " * 3000, " ".join(f"w{i}" for i in range(500)), "\U0001f600 \U0001f600 end",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = quality.rule_ledger(docs.withColumnRenamed("text", "body"), "body").collect()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_policies_and_ablation_read_the_ledger(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ledger = quality.rule_ledger(docs)
    kept = {r.doc_id for r in ledger.where(quality.passes("base")).collect()}
    assert kept == {10}
    effect = {r.rule: (r.failed, r.only_this) for r in quality.ablation(ledger, "base").collect()}
    failed = [(n < 50, 100 * again > 50 * n) for n, _, _, _, again in map(plain, TEXTS)]
    assert effect["too_few_words"] == (sum(a for a, _ in failed), sum(a and not b for a, b in failed))
    assert effect["mostly_repeated_words"] == (sum(b for _, b in failed), sum(b and not a for a, b in failed))
    empty = {r.rule: r.failed for r in quality.ablation(ledger.where("false"), "base").collect()}
    assert set(empty.values()) == {0}
