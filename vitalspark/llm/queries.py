"""One query for each text operator, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import decontaminate, language, language_model, mixing, near_copies, quality, simhash, token_alignment, token_files, toxicity, url_filter
from vitalspark.llm.common import fold, table

# Listed hosts and folders: the newest top-level blocks, with the sections that stay readable.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path and verdict of every page's url."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failure bits and the verdict of the strict policy for every document."""
    ledger = quality.rule_ledger(table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = ~quality.passes("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & quality.passes("strict")).alias("kept"), "failures",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of all documents is held out of the training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language.fit(docs.where("NOT held_out AND lang IS NOT NULL"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files that are written here."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_files.encode_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the number of edits."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.find_items(docs, table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes, beside its source's target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out of the training."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    lexicon = toxicity.fit(docs.where("NOT held_out"), labels)
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, with the group's lowest id and size."""
    return near_copies.near_copy_groups(table(spark, folder, "documents").select("doc_id", "text"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by the language model and by plain counts; a tenth is held out of the training."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 10) == 0)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return language_model.score_texts(docs, vocabulary, train=~F.col("held_out"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the lowest id among the documents that it is linked with."""
    return simhash.fingerprint_groups(table(spark, folder, "documents").select("doc_id", "text"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document, and how common that is in all of them."""
    vocabularies = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.link_report(table(spark, folder, "documents").select("doc_id", "text"), *vocabularies)
