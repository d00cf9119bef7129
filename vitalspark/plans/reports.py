"""Report and table queries over the feed folder.

Each function takes a session and the folder holding the feed and log tables
and returns a DataFrame. They build the warehouse layers lazily from the raw
feeds, so each result covers all batches and all rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import NULL_WORDS
from ..functions.dates import instant
from ..operators import analytics, audit, measures
from ..operators.bronze import normalize_feed, row_hash
from ..operators.contracts import readmission_flag
from ..operators.dedup import keep_last
from ..operators.merge import attribute_hash, versions_at
from ..schemas import CLAIMS, ENCOUNTERS, PATIENT_TRACKED, PATIENTS, SILVER_PATIENT_COLUMNS, FeedSpec
from ..session import new_folder
from ..sources.feeds import read_table
from .pipeline import quarantine_rows
from .pipeline_tables import Tables
from .warehouse import Warehouse

CURRENT_COLUMNS = ("patient_id", *PATIENT_TRACKED, "effective_from")


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# Raw-line functions --------------------------------------------------------


def null_normalize(spark: SparkSession, folder: str, null_words: tuple[str, ...] = NULL_WORDS) -> DataFrame:
    """Claim lines, one per (file, line), with null words and empty cells turned into nulls."""
    feed = read_table(spark, folder, CLAIMS.table)
    return normalize_feed(feed, CLAIMS, null_words).dropDuplicates(["source_file", "line_no"]).drop("batch_date")


def claim_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Content hash of every claim line over its file name and normalised values."""
    feed = read_table(spark, folder, CLAIMS.table)
    norm = normalize_feed(feed, CLAIMS).dropDuplicates(["source_file", "line_no"])
    return norm.select("source_file", "line_no", row_hash(CLAIMS).alias("row_hash"))


# Validation ----------------------------------------------------------------


def _validation_view(wh: Warehouse, entities: str, key: str) -> DataFrame:
    return wh.validated(entities).select(
        "source_file", "line_no", "batch_date", F.col(f"raw_{key}").alias(key), "is_valid", "failed_fields", "rejection_reason"
    )


def validate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _validation_view(_wh(spark, folder), "patients", "patient_id")


def validate_claims(spark: SparkSession, folder: str) -> DataFrame:
    return _validation_view(_wh(spark, folder), "claims", "claim_id")


def validate_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return _validation_view(_wh(spark, folder), "encounters", "encounter_id")


def encounter_preclean(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter Bronze rows with blank discharge dates nulled and a strict readmission flag."""
    rows = _wh(spark, folder).bronze("encounters")
    return rows.select(
        "source_file",
        "line_no",
        "encounter_id",
        F.nullif(F.col("discharge_date"), F.lit("")).alias("discharge_date"),
        readmission_flag(F.col("is_readmission")).alias("is_readmission"),
    )


def valid_claims_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid claim Bronze row, typed, before keeping one per key."""
    return _wh(spark, folder).valid("claims").select("source_file", "line_no", "batch_date", *CLAIMS.columns)


def rejection_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per entity and failing field."""
    wh = _wh(spark, folder)
    parts = [
        wh.validated(name).select(F.lit(spec.entity).alias("entity"), F.explode("failed_fields").alias("field"))
        for name, spec in (("patients", PATIENTS), ("claims", CLAIMS), ("encounters", ENCOUNTERS))
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("entity", "field").agg(F.count(F.lit(1)).alias("rows"))


def batch_dedup_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and claim id, the arrival position of the last valid row."""
    rows = _wh(spark, folder).valid("claims").select("batch_date", "claim_id", "source_file", "line_no")
    return keep_last(rows, ["batch_date", "claim_id"], ["source_file", "line_no"])


def patient_attribute_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Hash of the eight tracked attributes of each valid patient row."""
    rows = _wh(spark, folder).valid("patients")
    return rows.select("source_file", "line_no", "patient_id", attribute_hash(PATIENT_TRACKED).alias("attr_hash"))


def quality_gate(spark: SparkSession, folder: str, threshold: float = 0.10) -> DataFrame:
    """Per batch and entity, the share of rejected Bronze rows and whether it passes."""
    wh = _wh(spark, folder)
    parts = [
        wh.validated(name).select("batch_date", F.lit(name).alias("entity"), "is_valid")
        for name in ("patients", "claims", "encounters")
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    agg = rows.groupBy("batch_date", "entity").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(~F.col("is_valid")).alias("rows_rejected")
    )
    rate = F.col("rows_rejected").cast("double") / F.greatest(F.col("rows_in"), F.lit(1)).cast("double")
    return agg.withColumn("rejection_rate", rate).withColumn("passed", F.col("rejection_rate") <= F.lit(threshold))


# Silver ----------------------------------------------------------------------


def _stored(df: DataFrame, tables: Tables, name: str) -> DataFrame:
    """The table as written to the warehouse and read back."""
    path = f"{tables.root}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _upsert(spark: SparkSession, folder: str, spec: FeedSpec, layer: str) -> DataFrame:
    """Write a feed's rejected rows to the quarantine and its latest valid rows to the keyed table."""
    wh, tables = _wh(spark, folder), Tables(new_folder(spark, "warehouse"))
    now = dt.datetime.now(dt.timezone.utc)
    rejected = quarantine_rows(wh.validated(spec.entities), spec, str(uuid.uuid4()), now).drop("batch_date")
    rejected.write.mode("append").parquet(tables.audit("quarantine"))
    return _stored(getattr(wh, layer), tables, layer)


def silver_claims_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, CLAIMS, "silver_claims")


def silver_encounters_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, ENCOUNTERS, "silver_encounters")


def silver_patients_scd2(spark: SparkSession, folder: str) -> DataFrame:
    history = _wh(spark, folder).patient_history.select(*SILVER_PATIENT_COLUMNS)
    return _stored(history, Tables(new_folder(spark, "warehouse")), "silver_patients")


def current_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).current_patients.select(*CURRENT_COLUMNS)


AS_OF_INSTANT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def patients_as_of(spark: SparkSession, folder: str, at: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Member attributes as they stood at instant ``at``."""
    return versions_at(_wh(spark, folder).patient_history, instant(at)).select(*CURRENT_COLUMNS)


# Gold ------------------------------------------------------------------------


def gold_dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(_wh(spark, folder).dim_patient(), Tables(new_folder(spark, "warehouse")), "dim_patient")


def gold_fact_claims(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(_wh(spark, folder).fact_claims, Tables(new_folder(spark, "warehouse")), "fact_claims")


def gold_fact_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(_wh(spark, folder).fact_encounters, Tables(new_folder(spark, "warehouse")), "fact_encounters")


def calendar_dropped_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows, Gold rows and the difference, for claims and encounters."""
    wh, tables = _wh(spark, folder), Tables(new_folder(spark, "warehouse"))
    # Stored, so that the feeds are checked and merged once for both counts.
    wh.silver_claims = _stored(wh.silver_claims, tables, "silver_claims")
    wh.silver_encounters = _stored(wh.silver_encounters, tables, "silver_encounters")

    def counts(entity: str, silver: DataFrame, fact: DataFrame) -> DataFrame:
        s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
        g = fact.agg(F.count(F.lit(1)).alias("gold_rows"))
        return s.join(g, how="inner").select(F.lit(entity).alias("entity"), "silver_rows", "gold_rows")

    both = counts("claims", wh.silver_claims, wh.fact_claims).unionByName(
        counts("encounters", wh.silver_encounters, wh.fact_encounters)
    )
    return both.withColumn("dropped", F.col("silver_rows") - F.col("gold_rows"))


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analytics.orphan_claims(wh.fact_claims, wh.dim_patient())


# Views -----------------------------------------------------------------------


def monthly_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_cost_trend(_wh(spark, folder).claim_costs())


def monthly_cost_trend_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_cost_trend(_wh(spark, folder).claim_costs(), approximate=True)


def chronic_condition_cost(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chronic_condition_cost(_wh(spark, folder).fact_claims)


def chronic_condition_cost_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chronic_condition_cost(_wh(spark, folder).fact_claims, approximate=True)


def readmission_rate_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.readmission_rate_by_facility(_wh(spark, folder).fact_encounters)


def readmission_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.readmission_trend(_wh(spark, folder).fact_encounters)


def patient_cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analytics.patient_cost_ranking(wh.fact_claims, wh.dim_patient())


def enrollment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.enrollment_mix(_wh(spark, folder).dim_patient())


def denial_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.denial_analysis(_wh(spark, folder).fact_claims)


def approved_by_plan_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analytics.approved_by_plan_month(wh.fact_claims, wh.dim_patient())


def top_denial_providers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_denial_providers(_wh(spark, folder).fact_claims)


def top_condition_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_condition_cost_share(_wh(spark, folder).fact_claims)


def top_member_cost_share_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter, the share of approved spend from the costliest 5% and 10% of that quarter's members."""
    wh = _wh(spark, folder)
    return analytics.top_member_cost_share_by_period(wh.fact_claims, wh.dim_patient(), "quarter")


def claim_lag_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per incurred month and months until first reported, with completion."""
    wh = _wh(spark, folder)
    return analytics.claim_lag_triangle(wh.fact_claims, wh.claim_first_arrival())


# Measures --------------------------------------------------------------------


def total_approved(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_approved(monthly_cost_trend(spark, folder))


def pmpm(spark: SparkSession, folder: str) -> DataFrame:
    return measures.pmpm(monthly_cost_trend(spark, folder))


def mom_cost_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.mom_cost_growth(monthly_cost_trend(spark, folder))


def yoy_cost_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.yoy_cost_growth(monthly_cost_trend(spark, folder))


def pmpm_12_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.pmpm_12_month_trend(monthly_cost_trend(spark, folder))


def readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    return measures.readmission_rate(readmission_rate_by_facility(spark, folder))


def denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    return measures.denial_rate(denial_analysis(spark, folder))


def top_cost_band_amount(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_cost_band_amount(patient_cost_ranking(spark, folder))


def top_member_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_member_cost_share(patient_cost_ranking(spark, folder))


# Load health -----------------------------------------------------------------


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    return audit.run_health(read_table(spark, folder, "run_log"))


def file_health(spark: SparkSession, folder: str) -> DataFrame:
    return audit.file_health(read_table(spark, folder, "file_log"), read_table(spark, folder, "run_log"))


def latest_file_status(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_file_status(read_table(spark, folder, "file_log"))


def step_failures(spark: SparkSession, folder: str) -> DataFrame:
    return audit.step_failures(read_table(spark, folder, "step_log"), read_table(spark, folder, "run_log"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.quarantine_summary(read_table(spark, folder, "quarantine_log"))
