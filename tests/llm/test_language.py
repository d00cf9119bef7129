"""Language identification on made-up languages, by held-out accuracy, and on odd rows."""

from __future__ import annotations

import random

from vitalspark.llm import language

SYLLABLES = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ei", "ß"], "cc": ["ción", "ue", "ll", "os"]}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(12))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang), lang, 0.5) for i, lang in enumerate(["aa"] * 120 + ["bb"] * 40 + ["cc"] * 40)]
    odd = [(900, None, "aa", 0.1), (901, "", "bb", 0.1), (902, "12 !? 7", None, 0.1), (None, "wherwher", None, 0.1)]
    docs = spark.createDataFrame(rows + odd + rows[:3], "doc_id long, text string, lang string, score double")
    model = language.fit(docs.where("doc_id % 2 = 0"), per_language=50, landmarks=20)
    got = language.identify(docs, model).collect()
    assert len(got) == len(rows) + len(odd) + 3
    for r in got:
        assert 0 <= r.score <= 1
        assert r.lang_pred == (r.lang if (r.doc_id or 0) < 900 and r.lang else "aa" if r.text == "wherwher" else "und")


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"


def test_number_signs_are_no_letters():
    assert not language.has_letter("½ ² Ⅷ 12_") and language.has_letter("12 ß")
