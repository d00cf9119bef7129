"""Bronze: raw landing lines, null-normalised, hashed and stored once per content.

A Bronze row stands for every line of one file with the same normalised
content; it keeps the smallest line number of that content. Re-delivered files
and repeated lines therefore collapse, while equal lines of different files stay
apart because the file name is part of the hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import NULL_WORDS, null_normalize
from ..functions.hashing import named_content_hash
from ..schemas import FeedSpec


def normalize_feed(feed: DataFrame, spec: FeedSpec, null_words: tuple[str, ...] = NULL_WORDS) -> DataFrame:
    """Lineage columns plus every value column null-normalised, as text."""
    return feed.select(
        "batch_date",
        "source_file",
        "line_no",
        *[null_normalize(F.col(c).cast("string"), null_words).alias(c) for c in spec.columns],
    )


def row_hash(spec: FeedSpec) -> Column:
    """Content hash of a normalised line over its file name and value columns, in name order."""
    return named_content_hash(["source_file", *spec.columns])


def bronze_rows_by_batch(feed: DataFrame, spec: FeedSpec, pieces: DataFrame) -> DataFrame:
    """``bronze_rows`` with each batch's rows together, so that they can be written by batch without another shuffle.

    ``pieces`` has the number of tasks that each ``batch_date`` is spread over. Equal lines meet in one of them,
    since their content picks it.
    """
    return _by_batch(normalize_feed(feed, spec), spec.columns, pieces).select("batch_date", "source_file", "line_no", *spec.columns)


def _by_batch(rows: DataFrame, content: Sequence[str], pieces: DataFrame) -> DataFrame:
    piece = F.pmod(F.xxhash64("source_file", *content), F.coalesce("pieces", F.lit(1)))
    rows = rows.join(F.broadcast(pieces), "batch_date", "left").withColumn("piece", piece).repartition("batch_date", "piece")
    rows = rows.groupBy("batch_date", "piece", "source_file", *content).agg(F.min("line_no").alias("line_no"))
    return rows.sortWithinPartitions("batch_date")


def bronze_rows(feed: DataFrame, spec: FeedSpec, null_words: tuple[str, ...] = NULL_WORDS, with_hash: bool = False) -> DataFrame:
    """One row per distinct (file, normalised content): lineage and the values.

    The content columns are grouping keys and only ``min(line_no)`` is
    aggregated, so Spark plans a hash aggregate with a map-side partial step:
    a file delivered many times, or one huge file, collapses before the shuffle.
    Grouping by content makes the hash unnecessary for deduplication, so
    ``row_hash`` is only added (``with_hash``) where Bronze is stored, after the
    shuffle, where it is computed once per distinct line and in parallel.
    """
    rows = normalize_feed(feed, spec, null_words).groupBy("batch_date", "source_file", *spec.columns).agg(
        F.min("line_no").alias("line_no"),
    )
    if with_hash:
        rows = rows.withColumn("row_hash", row_hash(spec))
        return rows.select("batch_date", "source_file", "line_no", "row_hash", *spec.columns)
    return rows.select("batch_date", "source_file", "line_no", *spec.columns)


def bronze_rows_with_extras(lines: DataFrame, spec: FeedSpec, pieces: DataFrame) -> DataFrame:
    """``bronze_rows_by_batch`` of lines that also have a map of ``extra_columns``, whose values count as content."""
    entries = F.transform(F.array_sort(F.map_entries("extra_columns")), lambda e: F.struct(e["key"].alias("key"), null_normalize(e["value"]).alias("value")))
    values = [null_normalize(F.col(c)).alias(c) for c in spec.columns]
    rows = lines.select("batch_date", "source_file", "line_no", *values, entries.alias("extras"))
    rows = _by_batch(rows, [*spec.columns, "extras"], pieces)
    return rows.select("batch_date", "source_file", "line_no", *spec.columns, F.map_from_entries("extras").alias("extra_columns"))


def with_extras_hash(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """``bronze_rows_with_extras`` with their ``row_hash``, which takes as much space as all their values together."""
    rows = rows.withColumn("extras", F.array_sort(F.map_entries("extra_columns")))
    return rows.withColumn("row_hash", named_content_hash(["source_file", *spec.columns, "extras"])).drop("extras")


def payload(spec: FeedSpec) -> Column:
    """The value columns as a map from column name to text, nulls kept."""
    return F.create_map(*[x for c in spec.columns for x in (F.lit(c), F.col(c))])


def envelope(rows: DataFrame, spec: FeedSpec, run_id: str, ingested_at: Column) -> DataFrame:
    """Bronze table layout: lineage, hash, payload map (unknown columns of the file included), run id and load time."""
    values = F.map_concat(payload(spec), F.col("extra_columns")) if "extra_columns" in rows.columns else payload(spec)
    return rows.select(
        "batch_date",
        "source_file",
        "line_no",
        "row_hash",
        values.alias("payload"),
        F.lit(run_id).alias("run_id"),
        ingested_at.alias("ingested_at"),
    )


def expand_payload(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bronze rows with the payload expanded to one text column per field (absent keys give null)."""
    return bronze.select(
        "batch_date",
        "source_file",
        "line_no",
        "row_hash",
        *[F.try_element_at("payload", F.lit(c)).alias(c) for c in spec.columns],
    )


def new_rows(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Candidates whose (batch_date, row_hash) is not in ``existing`` Bronze yet."""
    if existing is None:
        return candidates
    return candidates.join(existing.select("batch_date", "row_hash"), ["batch_date", "row_hash"], "left_anti")


def new_hashes(feed: DataFrame, spec: FeedSpec, existing: DataFrame) -> DataFrame:
    """The (batch_date, digest) of the feed's lines that are not in ``existing`` Bronze yet, where ``digest`` is the row hash in bytes.

    Only batch dates and digests are shuffled, not the lines.
    """
    key = ["batch_date", F.unhex("row_hash").alias("digest")]
    lines = normalize_feed(feed, spec).withColumn("row_hash", row_hash(spec)).select(*key)
    return lines.join(existing.select(*key), ["batch_date", "digest"], "left_anti").distinct()


def rows_of_hashes(feed: DataFrame, spec: FeedSpec, hashes: DataFrame) -> DataFrame:
    """``bronze_rows`` of ``feed``, with their hash, that are among ``new_hashes``."""
    lines = normalize_feed(feed, spec).withColumn("row_hash", row_hash(spec)).withColumn("digest", F.unhex("row_hash"))
    lines = lines.join(hashes, ["batch_date", "digest"], "left_semi")
    rows = lines.groupBy("batch_date", "digest", "row_hash", "source_file", *spec.columns).agg(F.min("line_no").alias("line_no"))
    return rows.select("batch_date", "source_file", "line_no", "row_hash", *spec.columns)
