"""Prepare a corpus for training: drop toxic documents, near copies and leaked benchmark items, mix the sources, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before it kept and
the folder of the other tables; all but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import decontaminate, mixing, near_copies, token_files, toxicity
from vitalspark.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    lexicon = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, lexicon, out="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    planned = mixing.mix_sources(docs.withColumn("_columns", F.struct(*docs.columns)))
    return planned.select("_columns", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_columns.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in the token files."""
    return token_files.encode_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("drop_leaked", drop_leaked),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
