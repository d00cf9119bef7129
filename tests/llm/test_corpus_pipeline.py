"""The whole pipeline, and each stage alone, on a few small documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    passage = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    item, page = passage(15), passage(80)
    texts = [passage(60) for _ in range(12)] + [page, page, f"{page} more", f"{passage(20)} {item} {passage(20)}", None, ""]
    rows = [(i, t, "en", f"source {i % 2}", len(t or "")) for i, t in enumerate(texts)] + [(None, passage(30), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda x: (x is not None, x))
    everything = [None, *range(18)]
    assert ids(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == everything
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))) == [x for x in everything if x not in (13, 14)]
    assert ids(corpus_pipeline.drop_leaked(spark, docs, str(tmp_path))) == [x for x in everything if x != 15]
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and max(map(ids(mixed).count, everything)) <= 3
    assert not set(ids(corpus_pipeline.run(spark, str(tmp_path)))) & {13, 14, 15}
