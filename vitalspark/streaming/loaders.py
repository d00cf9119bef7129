"""Structured Streaming loaders for the landing feeds.

Feed rows arrive as files (each file one delivery of one landing file, with its
lineage columns). The file source records which files each micro-batch read
in the checkpoint location, so a stopped query resumes where it left off.
Every micro-batch is applied with an idempotent merge: the Bronze append skips
(batch_date, row_hash) pairs already stored, the keyed tables take their new rows
as they are and give the latest arrival per key, and the history merge opens no version for an observation it
already reflects. A micro-batch replayed after a failure therefore changes
nothing, which makes the tables exactly-once across restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import batch_run_time
from ..operators.bronze import bronze_rows
from ..operators.contracts import CONTRACTS, encounter_preclean
from ..operators.merge import ARRIVAL
from ..operators.validation import validate
from ..plans.members import apply_observations
from ..plans.pipeline import load_bronze, quarantine_rows, write_quarantine
from ..plans.pipeline_tables import Tables
from ..plans.warehouse import patient_observations
from ..schemas import ENCOUNTERS, PATIENTS, FeedSpec
from ..sources.buckets import add_arrivals, read_buckets
from ..sources.tables import has_committed


def feed_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in spec.columns]
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("batch_date", T.DateType()),
            T.StructField("line_no", T.LongType()),
        ]
    )


def feed_stream(spark: SparkSession, landing: str, spec: FeedSpec, files_per_trigger: int | None = None, bytes_per_trigger: int = 1 << 29) -> DataFrame:
    """Stream of feed rows from Parquet drops under ``landing``, oldest files first.

    A micro-batch is limited by its bytes, so that many small files don't make many small batches, or by its
    number of files when given.
    """
    reader = spark.readStream.schema(feed_schema(spec))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(landing)


def _run(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> StreamingQuery:
    """Start applying each micro-batch, kept as ``prepare`` makes it while ``apply`` reads it several times."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_bronze_stream(stream: DataFrame, spec: FeedSpec, tables: Tables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's new lines to the feed's Bronze table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_bronze(batch.sparkSession, batch, spec, tables, run_id=f"stream-{spec.entities}-{batch_id}")

    return _run(stream, apply, checkpoint, available_now)


def _validated(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    if spec is ENCOUNTERS:
        rows = encounter_preclean(rows)
    return validate(rows, CONTRACTS[spec.entities])


def _quarantine(checked: DataFrame, spec: FeedSpec, tables: Tables, batch_id: int) -> None:
    """Add a micro-batch's rejected rows once: a replay finds the committed folder and skips."""
    load = f"stream-{spec.entities}-{batch_id:08d}"
    if not has_committed(checked.sparkSession, tables.audit("quarantine"), f"load={load}-"):
        at = dt.datetime.now(dt.timezone.utc)
        write_quarantine(quarantine_rows(checked, spec, f"stream-{spec.entities}-{batch_id}", at), tables, load)


def start_upsert_stream(stream: DataFrame, spec: FeedSpec, tables: Tables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each micro-batch and add its valid rows to the keyed Silver table.

    What is written grows with the rows that arrive, not with the table.
    """

    def apply(rows: DataFrame, batch_id: int) -> None:
        checked = _validated(rows, spec)
        _quarantine(checked, spec, tables, batch_id)
        valid = checked.filter("is_valid").select(*ARRIVAL, *spec.columns)
        if spec is ENCOUNTERS:
            valid = valid.withColumn("length_of_stay_days", F.datediff("discharge_date", "admit_date"))
        add_arrivals(tables.silver(spec.entities), spec.key, valid)

    # Repeated lines are found once, for the valid and the rejected rows.
    return _run(stream, apply, checkpoint, available_now, lambda batch: bronze_rows(batch, spec))


def start_history_stream(stream: DataFrame, tables: Tables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each micro-batch of patient rows and apply it to the versioned history."""

    def apply(rows: DataFrame, batch_id: int) -> None:
        checked = _validated(rows, PATIENTS)
        _quarantine(checked, PATIENTS, tables, batch_id)
        apply_observations(tables, patient_observations(checked.filter("is_valid")))

    return _run(stream, apply, checkpoint, available_now, lambda batch: bronze_rows(batch, PATIENTS))


def keyed_table(spark: SparkSession, tables: Tables, name: str, columns: tuple[str, ...]) -> DataFrame:
    """The stored keyed Silver table in its reporting layout."""
    df = read_buckets(spark, tables.silver(name))
    return df.withColumn("updated_at", batch_run_time("batch_date")).select(*columns)
