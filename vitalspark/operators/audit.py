"""Load-health views over the run, step, file and quarantine logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import round_ratio
from .dedup import keep_last

MIB = 1_048_576


def run_health(runs: DataFrame) -> DataFrame:
    """Runs with their duration in seconds (null while running), newest first."""
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("double") / 1e6
    return runs.select(
        "run_id",
        "pipeline_name",
        "batch_date",
        "status",
        "started_at",
        "finished_at",
        duration.alias("duration_seconds"),
        "error_message",
    ).orderBy(F.col("started_at").desc_nulls_first())


def file_health(files: DataFrame, runs: DataFrame) -> DataFrame:
    """File log rows with size in MiB and their run's batch date, newest first."""
    size_mb = round_ratio(F.col("file_size_bytes"), F.lit(MIB), 1, result_type="decimal(12,1)")
    return (
        files.join(runs.select("run_id", "batch_date", "pipeline_name"), "run_id")
        .select(
            "file_log_id",
            "source_file",
            "entity",
            "status",
            "file_size_bytes",
            size_mb.alias("file_size_mb"),
            "rows_read",
            "rows_inserted",
            "chunks_processed",
            "error_message",
            "started_at",
            "finished_at",
            "batch_date",
            "pipeline_name",
        )
        .orderBy(F.col("started_at").desc_nulls_first(), F.col("file_log_id").desc())
    )


def latest_file_status(files: DataFrame) -> DataFrame:
    """The newest log row per file (a null start counts as newest; ties by run id, then log id)."""
    ranked = files.select(
        "source_file",
        F.col("started_at").isNull().alias("_open"),
        "started_at",
        "run_id",
        "file_log_id",
        "entity",
        "status",
        "rows_inserted",
        "error_message",
    )
    last = keep_last(ranked, ["source_file"], ["_open", "started_at", "run_id", "file_log_id"])
    return last.select("source_file", "entity", "status", "rows_inserted", "error_message", "started_at").orderBy("source_file")


def step_failures(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed steps with their run's batch date, newest first."""
    return (
        steps.filter(F.col("status") == "FAILED")
        .join(runs.select("run_id", "batch_date"), "run_id")
        .select(
            "step_id",
            "run_id",
            "batch_date",
            "step_name",
            "status",
            "rows_in",
            "rows_out",
            "rows_rejected",
            "duration_ms",
            "error_message",
            "finished_at",
        )
        .orderBy(F.col("finished_at").desc_nulls_first(), F.col("step_id").desc())
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Occurrences and latest time per entity and exact reason, most frequent first."""
    return (
        quarantine.groupBy("entity", "rejection_reason")
        .agg(F.count(F.lit(1)).alias("occurrence_count"), F.max("quarantined_at").alias("most_recent"))
        .orderBy(F.col("occurrence_count").desc(), "entity", "rejection_reason")
    )
