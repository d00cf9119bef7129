"""Feed layouts and the stored table layouts of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE = ("source_file", "batch_date", "line_no")


@dataclass(frozen=True)
class FeedSpec:
    """One landing feed: its value columns in file order and its natural key."""

    table: str  # name of the raw feed table
    entity: str  # singular, as quarantine records name it
    entities: str  # plural, as file and step logs name it
    key: str
    columns: tuple[str, ...]


PATIENTS = FeedSpec(
    table="patient_feed",
    entity="patient",
    entities="patients",
    key="patient_id",
    columns=(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "plan_type",
        "plan_start_date",
        "zip_code",
        "chronic_conditions",
    ),
)

CLAIMS = FeedSpec(
    table="claim_feed",
    entity="claim",
    entities="claims",
    key="claim_id",
    columns=(
        "claim_id",
        "patient_id",
        "encounter_id",
        "claim_date",
        "diagnosis_code",
        "procedure_code",
        "claim_amount",
        "approved_amount",
        "claim_status",
        "provider_id",
    ),
)

ENCOUNTERS = FeedSpec(
    table="encounter_feed",
    entity="encounter",
    entities="encounters",
    key="encounter_id",
    columns=(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        "encounter_type",
        "facility_id",
        "is_readmission",
    ),
)

FEEDS = {spec.entities: spec for spec in (PATIENTS, CLAIMS, ENCOUNTERS)}

# The eight patient attributes whose change opens a new history version.
PATIENT_TRACKED = PATIENTS.columns[1:]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("row_hash", T.StringType(), True),
        T.StructField("payload", T.MapType(T.StringType(), T.StringType(), True), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

SILVER_CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "encounter_id",
    "claim_date",
    "diagnosis_code",
    "procedure_code",
    "claim_amount",
    "approved_amount",
    "claim_status",
    "provider_id",
    "updated_at",
)

SILVER_ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "admit_date",
    "discharge_date",
    "encounter_type",
    "facility_id",
    "is_readmission",
    "length_of_stay_days",
    "updated_at",
)

SILVER_PATIENT_COLUMNS = (
    "surrogate_key",
    "patient_id",
    *PATIENT_TRACKED,
    "effective_from",
    "effective_to",
    "is_current",
    "row_hash",
)
