"""The warehouse as one lazy plan over the raw feeds.

``Warehouse`` wires the operators layer by layer: Bronze rows, validation,
Silver merges and the Gold star schema. Nothing is computed until a result is
used, so Catalyst sees each report as one plan from the Parquet scans (with
column pruning) to the final aggregate. Replaying every batch in order is
expressed set-based: the last valid row per key by arrival order is one
partially-aggregated shuffle, and history versions are one bounded window per
member, which give the same tables as applying the batches one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import batch_run_time
from ..operators import gold
from ..operators.bronze import bronze_rows
from ..operators.contracts import CONTRACTS, encounter_preclean
from ..operators.dedup import keep_last
from ..operators.merge import ARRIVAL, history_merge
from ..operators.validation import validate
from ..schemas import CLAIMS, ENCOUNTERS, FEEDS, PATIENT_TRACKED, PATIENTS, SILVER_CLAIM_COLUMNS, SILVER_ENCOUNTER_COLUMNS
from ..sources.feeds import LazyTables


def patient_observations(valid: DataFrame) -> DataFrame:
    """Per batch, the last valid row of each patient, stamped with the batch's run time."""
    last = keep_last(valid.select(*ARRIVAL, *PATIENTS.columns), [PATIENTS.key, "batch_date"], ["source_file", "line_no"])
    return last.select(PATIENTS.key, batch_run_time("batch_date").alias("effective_from"), *PATIENT_TRACKED, "source_file", "line_no")


class Warehouse:
    """Lazy layers built from the three feed DataFrames."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], calendar_years: tuple[int, int] = gold.CALENDAR_YEARS):
        self.spark = spark
        self.feeds = feeds
        self.calendar_years = calendar_years

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Warehouse":
        feeds = LazyTables(spark, folder, {name: spec.table for name, spec in FEEDS.items()})
        return cls(spark, feeds, **kw)

    # Bronze and validation -------------------------------------------------

    def bronze(self, entities: str) -> DataFrame:
        """Bronze rows (values expanded) of one feed."""
        return bronze_rows(self.feeds[entities], FEEDS[entities])

    def validated(self, entities: str) -> DataFrame:
        """Every Bronze row with typed values, failed fields and reasons."""
        rows = self.bronze(entities)
        if entities == "encounters":
            rows = encounter_preclean(rows)
        return validate(rows, CONTRACTS[entities])

    def valid(self, entities: str) -> DataFrame:
        return self.validated(entities).filter("is_valid")

    # Silver ----------------------------------------------------------------

    def silver_claims_rows(self, values: Sequence[str] | None = None) -> DataFrame:
        """Keyed claims with their winning arrival columns, and all values or some."""
        rows = self.valid("claims").select(*ARRIVAL, *CLAIMS.columns)
        return keep_last(rows, [CLAIMS.key], ARRIVAL, values)

    @cached_property
    def silver_claims(self) -> DataFrame:
        return self.silver_claims_rows().select(
            *SILVER_CLAIM_COLUMNS[:-1], batch_run_time("batch_date").alias("updated_at")
        )

    def claim_first_arrival(self) -> DataFrame:
        """Per claim id, the batch date of its first valid row."""
        return self.valid("claims").groupBy("claim_id").agg(F.min("batch_date").alias("first_batch"))

    def silver_encounters_rows(self) -> DataFrame:
        rows = self.valid("encounters").select(
            *ARRIVAL,
            *ENCOUNTERS.columns,
            F.datediff("discharge_date", "admit_date").alias("length_of_stay_days"),
        )
        return keep_last(rows, [ENCOUNTERS.key], ARRIVAL)

    @cached_property
    def silver_encounters(self) -> DataFrame:
        return self.silver_encounters_rows().select(
            *SILVER_ENCOUNTER_COLUMNS[:-1], batch_run_time("batch_date").alias("updated_at")
        )

    def patient_observations(self) -> DataFrame:
        return patient_observations(self.valid("patients"))

    @cached_property
    def patient_history(self) -> DataFrame:
        return history_merge(None, self.patient_observations(), PATIENTS.key, PATIENT_TRACKED)

    @cached_property
    def current_patients(self) -> DataFrame:
        return self.patient_history.filter("is_current")

    # Gold ------------------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, *self.calendar_years)

    @cached_property
    def patient_as_of(self):
        """Ages are taken as of the latest patient batch."""
        return self.feeds["patients"].agg(F.max("batch_date")).first()[0]

    def dim_patient(self, as_of: Column | None = None) -> DataFrame:
        if as_of is None:
            as_of = F.lit(self.patient_as_of).cast("date")
        return gold.dim_patient(self.current_patients, as_of)

    @cached_property
    def fact_claims(self) -> DataFrame:
        return gold.fact_claims(self.silver_claims, self.dim_date)

    def claim_costs(self) -> DataFrame:
        """The claims fact with members, dates and amounts only, so that nothing else is sorted and shuffled by claim."""
        columns = ("patient_id", "claim_date", "claim_amount", "approved_amount")
        return gold.fact_claims(self.silver_claims_rows(columns), self.dim_date, columns)

    @cached_property
    def fact_encounters(self) -> DataFrame:
        return gold.fact_encounters(self.silver_encounters, self.dim_date)
