"""Make the warehouse layers and views queryable by name with Spark SQL.

``load_by_name`` stores every layer as a table of Spark's catalog, in the databases ``bronze``, ``silver``,
``gold`` and ``audit``, and defines the report views on them. They last as long as the catalog does and show
what the tables hold when they are read. ``register`` needs no storage: it installs temporary views for the Silver and Gold tables, the six
business views and the five load-health views, so reports can be written as
``spark.sql("SELECT ... FROM vw_monthly_cost_trend")``. Registering again
replaces the views, so it is safe to repeat.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, audit
from ..operators.bronze import bronze_rows, envelope
from ..schemas import FEEDS, SILVER_PATIENT_COLUMNS
from ..session import new_folder
from ..sources.feeds import read_table
from .warehouse import Warehouse

BUSINESS_VIEWS = (
    "vw_monthly_cost_trend",
    "vw_chronic_condition_cost",
    "vw_readmission_rate_by_facility",
    "vw_patient_cost_ranking",
    "vw_enrollment_mix",
    "vw_denial_analysis",
)
HEALTH_VIEWS = ("vw_run_health", "vw_file_health", "vw_latest_file_status", "vw_step_failures", "vw_quarantine_summary")
TABLE_VIEWS = ("silver_patients", "silver_claims", "silver_encounters", "dim_date", "dim_patient", "fact_claims", "fact_encounters")


def register(spark: SparkSession, folder: str) -> list[str]:
    """Register every layer table and view of the feeds under ``folder``; return the names."""
    wh = Warehouse.from_folder(spark, folder)
    dim = wh.dim_patient()
    tables = {
        "silver_patients": wh.patient_history,
        "silver_claims": wh.silver_claims,
        "silver_encounters": wh.silver_encounters,
        "dim_date": wh.dim_date,
        "dim_patient": dim,
        "fact_claims": wh.fact_claims,
        "fact_encounters": wh.fact_encounters,
    }
    runs = read_table(spark, folder, "run_log")
    files = read_table(spark, folder, "file_log")
    views = {
        "vw_monthly_cost_trend": analytics.monthly_cost_trend(wh.fact_claims),
        "vw_chronic_condition_cost": analytics.chronic_condition_cost(wh.fact_claims),
        "vw_readmission_rate_by_facility": analytics.readmission_rate_by_facility(wh.fact_encounters),
        "vw_patient_cost_ranking": analytics.patient_cost_ranking(wh.fact_claims, dim),
        "vw_enrollment_mix": analytics.enrollment_mix(dim),
        "vw_denial_analysis": analytics.denial_analysis(wh.fact_claims),
        "vw_run_health": audit.run_health(runs),
        "vw_file_health": audit.file_health(files, runs),
        "vw_latest_file_status": audit.latest_file_status(files),
        "vw_step_failures": audit.step_failures(read_table(spark, folder, "step_log"), runs),
        "vw_quarantine_summary": audit.quarantine_summary(read_table(spark, folder, "quarantine_log")),
    }
    for name, df in {**tables, **views}.items():
        df.createOrReplaceTempView(name)
    return [*tables, *views]


def _rounded(numerator: str, denominator: str, unit: int, kind: str) -> str:
    """SQL for a ratio of whole numbers rounded half up, where ``numerator`` is already multiplied by ``unit``."""
    return f"CAST(CAST((2 * ({numerator}) + {denominator}) DIV NULLIF(2 * {denominator}, 0) AS DECIMAL(30,0)) / {unit} AS {kind})"


VIEW_SQL = {
    "gold.vw_monthly_cost_trend": """
        SELECT *, CAST(total_approved AS DOUBLE) / members_with_claims AS pmpm_approved FROM (
            SELECT CAST(trunc(claim_date, 'month') AS DATE) AS month, count(DISTINCT patient_id) AS members_with_claims, count(*) AS claim_count,
                   CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claimed, CAST(sum(approved_amount) AS DECIMAL(22,2)) AS total_approved
            FROM gold.fact_claims GROUP BY 1)""",
    "gold.vw_chronic_condition_cost": f"""
        SELECT substring(diagnosis_code, 1, 3) AS diagnosis_group, count(DISTINCT patient_id) AS patients_affected, count(*) AS claim_count,
               CAST(sum(approved_amount) AS DECIMAL(22,2)) AS total_approved,
               {_rounded("CAST(sum(approved_amount) * 100 AS BIGINT)", "count(*)", 100, "DECIMAL(12,2)")} AS avg_claim_value
        FROM gold.fact_claims GROUP BY 1""",
    "gold.vw_readmission_rate_by_facility": f"""
        SELECT facility_id, count(*) AS total_encounters, count_if(is_readmission) AS readmissions,
               {_rounded("count_if(is_readmission) * 1000", "count(*)", 10, "DECIMAL(4,1)")} AS readmission_rate_pct,
               {_rounded("sum(length_of_stay_days) * 10", "count(length_of_stay_days)", 10, "DECIMAL(10,1)")} AS avg_length_of_stay
        FROM gold.fact_encounters GROUP BY 1""",
    # Ranking all members takes several passes, so each load stores it, beside the tables that it is made from.
    "gold.vw_patient_cost_ranking": "SELECT * FROM report_store.patient_cost_ranking",
    "gold.vw_enrollment_mix": """
        SELECT plan_type, age_band, gender, count(*) AS member_count, count_if(is_chronic) AS chronic_member_count
        FROM gold.dim_patient WHERE is_current GROUP BY 1, 2, 3""",
    "gold.vw_denial_analysis": f"""
        SELECT CAST(trunc(claim_date, 'month') AS DATE) AS month, provider_id, count_if(claim_status = 'DENIED') AS denied_claims, count(*) AS total_claims,
               {_rounded("count_if(claim_status = 'DENIED') * 1000", "count(*)", 10, "DECIMAL(4,1)")} AS denial_rate_pct,
               CAST(sum(CASE WHEN claim_status = 'DENIED' THEN claim_amount END) AS DECIMAL(22,2)) AS denied_amount
        FROM gold.fact_claims GROUP BY 1, 2""",
    "audit.vw_run_health": """
        SELECT run_id, pipeline_name, batch_date, status, started_at, finished_at,
               CAST(unix_micros(finished_at) - unix_micros(started_at) AS DOUBLE) / 1e6 AS duration_seconds, error_message
        FROM audit.pipeline_runs""",
    "audit.vw_file_health": f"""
        SELECT file_log_id, source_file, entity, f.status, file_size_bytes, {_rounded("file_size_bytes * 10", "1048576", 10, "DECIMAL(12,1)")} AS file_size_mb,
               rows_read, rows_inserted, chunks_processed, f.error_message, f.started_at, f.finished_at, batch_date, pipeline_name
        FROM audit.file_ingestion_log f JOIN audit.pipeline_runs USING (run_id)""",
    "audit.vw_latest_file_status": """
        SELECT source_file, last.entity, last.status, last.rows_inserted, last.error_message, last.started_at FROM (
            SELECT source_file, max(struct(started_at IS NULL AS open, started_at, run_id, file_log_id, entity, status, rows_inserted, error_message)) AS last
            FROM audit.file_ingestion_log GROUP BY 1)""",
    "audit.vw_step_failures": """
        SELECT step_id, run_id, batch_date, step_name, s.status, rows_in, rows_out, rows_rejected, duration_ms, s.error_message, s.finished_at
        FROM audit.pipeline_run_steps s JOIN audit.pipeline_runs USING (run_id) WHERE s.status = 'FAILED'""",
    "audit.vw_quarantine_summary": """
        SELECT entity, rejection_reason, count(*) AS occurrence_count, max(quarantined_at) AS most_recent FROM audit.quarantine GROUP BY 1, 2""",
}


def load_by_name(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Store all tables of the feeds and logs under their names and define the views; return the names of both.

    Loading again points each name at newly written files, so names last and no reader sees a half-written table.
    """
    wh = Warehouse.from_folder(spark, folder)
    tables: dict[str, DataFrame] = {
        f"bronze.{name}_raw": envelope(bronze_rows(wh.feeds[name], spec, with_hash=True), spec, str(uuid.uuid4()), F.current_timestamp())
        for name, spec in FEEDS.items()
    }
    tables |= {"silver.patients": wh.patient_history.select(*SILVER_PATIENT_COLUMNS), "silver.claims": wh.silver_claims, "silver.encounters": wh.silver_encounters}
    logs = {"pipeline_runs": "run_log", "pipeline_run_steps": "step_log", "file_ingestion_log": "file_log", "quarantine": "quarantine_log"}
    tables |= {f"audit.{name}": read_table(spark, folder, source) for name, source in logs.items()}
    root = new_folder(spark, "catalog")

    def save(name: str, df: DataFrame) -> DataFrame:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        df.write.mode("overwrite").option("path", f"{root}/{name.replace('.', '/')}").saveAsTable(name)
        return spark.table(name)

    stored = {name: save(name, df) for name, df in tables.items()}
    # Gold is built from the stored Silver tables, as the daily job does it.
    wh.silver_claims, wh.silver_encounters = stored["silver.claims"], stored["silver.encounters"]
    wh.current_patients = stored["silver.patients"].filter("is_current")
    for name, df in {"dim_date": wh.dim_date, "dim_patient": wh.dim_patient(), "fact_claims": wh.fact_claims, "fact_encounters": wh.fact_encounters}.items():
        stored[f"gold.{name}"] = save(f"gold.{name}", df)
    save("report_store.patient_cost_ranking", analytics.patient_cost_ranking(stored["gold.fact_claims"], stored["gold.dim_patient"]))
    for name, query in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return list(stored), list(VIEW_SQL)


def warehouse_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every table and view of the warehouse after a full load, with the rows found when reading it by name."""
    names = dict(zip(("table", "view"), load_by_name(spark, folder)))
    counts = (
        f"SELECT '{name.split('.')[0]}' AS schema_name, '{name.split('.')[1]}' AS object_name, '{kind}' AS kind, count(*) AS row_count FROM {name}"
        for kind, found in names.items() for name in found
    )
    return spark.sql(" UNION ALL ".join(counts))
