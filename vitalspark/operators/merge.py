"""Silver merges: keyed upserts and versioned (type 2) history.

Both merges are order-independent and idempotent. An upsert keeps, per key, the
row with the latest arrival (batch_date, source_file, line_no), so replaying a
batch, or applying batches twice, leaves the same rows. The history merge
recomputes version boundaries from change points, so re-applying a batch opens
no version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import content_hash
from .dedup import keep_last

ARRIVAL = ("batch_date", "source_file", "line_no")


def upsert(target: DataFrame | None, updates: DataFrame, key: str, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``; the later arrival overwrites every column.

    Rows carry their arrival columns, so an older update never replaces a newer
    row whatever order the merges run in.
    """
    rows = updates if target is None else target.unionByName(updates)
    return keep_last(rows, [key], order)


def attribute_hash(tracked: Sequence[str]) -> Column:
    """Hash of the tracked attributes in a fixed order; null equals null."""
    return content_hash(*tracked)


def history_merge(
    history: DataFrame | None,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    time_col: str = "effective_from",
    gathered: bool = False,
) -> DataFrame:
    """Apply dated observations to a versioned table.

    ``changes`` holds at most one observation per (key, time): the tracked
    attributes seen at that run time, with the ``source_file`` and ``line_no``
    they came from. A version opens at an observation whose attributes differ
    from the version current just before it; it closes when the next version
    opens. Existing versions are their own change points, so merging only
    needs them plus the new observations, and re-applying an observation that
    is already reflected changes nothing. When an existing change point and a
    new observation share a run time, the later arrival (file, then line) wins,
    so files of one batch may be applied in any order.

    Each key holds at most one observation per run, so the per-key window below
    is bounded by the number of runs, not by data volume. The result keeps the
    file and line that opened each version (``opened_file``, ``opened_line``).
    """
    obs = changes.select(
        key,
        F.col(time_col).alias("effective_from"),
        *tracked,
        attribute_hash(tracked).alias("row_hash"),
        F.col("source_file").alias("opened_file"),
        F.col("line_no").alias("opened_line"),
    )
    if history is not None:
        points = history.select(key, "effective_from", *tracked, "row_hash", "opened_file", "opened_line")
        obs = points.unionByName(obs)
    # Hash-partitioning by key once serves both windows below. Rows that are ``gathered`` by key already need none.
    obs = obs if gathered else obs.repartition(key)
    by_time = Window.partitionBy(key, "effective_from").orderBy(
        F.col("opened_file").desc_nulls_last(), F.col("opened_line").desc_nulls_last()
    )
    deduped = obs.withColumn("_n", F.row_number().over(by_time)).filter("_n = 1").drop("_n")
    by_key = Window.partitionBy(key).orderBy("effective_from")
    opened = deduped.withColumn("_prev", F.lag("row_hash").over(by_key)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("row_hash"))
    )
    versions = opened.withColumn("effective_to", F.lead("effective_from").over(by_key))
    return versions.select(
        content_hash(key, "effective_from").alias("surrogate_key"),
        key,
        *tracked,
        "effective_from",
        "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
        "row_hash",
        "opened_file",
        "opened_line",
    )


def versions_at(history: DataFrame, at: Column) -> DataFrame:
    """The version of each key valid at instant ``at``."""
    return history.filter((F.col("effective_from") <= at) & (F.col("effective_to").isNull() | (F.col("effective_to") > at)))
