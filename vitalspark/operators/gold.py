"""Gold star schema: calendar and member dimensions, claim and encounter facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import age_band, completed_years

CALENDAR_YEARS = (2022, 2027)


def calendar_days(start_year: int, end_year: int) -> int:
    return (dt.date(end_year, 12, 31) - dt.date(start_year, 1, 1)).days + 1


def dim_date(spark: SparkSession, start_year: int = CALENDAR_YEARS[0], end_year: int = CALENDAR_YEARS[1]) -> DataFrame:
    """One row per calendar day: year, quarter, month, padded month name, day, ISO week, weekend flag."""
    start = dt.date(start_year, 1, 1)
    days = spark.range(calendar_days(start_year, end_year)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def chronic_condition_count(c: Column) -> Column:
    """Pipe-separated items, empty and repeated ones included; 0 for null or empty text."""
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(F.size(F.split(c, "[|]", -1))).cast("int")


def dim_patient(current: DataFrame, as_of: Column) -> DataFrame:
    """Member dimension from current patient versions, with ages as of ``as_of``."""
    age = completed_years("date_of_birth", as_of)
    count = chronic_condition_count(F.col("chronic_conditions"))
    return current.select(
        F.sha2(F.col("patient_id"), 256).alias("patient_key"),
        "patient_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        age.alias("age"),
        age_band(age).alias("age_band"),
        "gender",
        "plan_type",
        "zip_code",
        count.alias("chronic_condition_count"),
        (count > 0).alias("is_chronic"),
        F.lit(True).alias("is_current"),
    )


def _in_calendar(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    # The calendar has one row per day of a fixed span of years (about 366 per
    # year), so its size is bounded by its parameters, not by the data.
    days = F.broadcast(calendar.select(F.col("date_key").alias(date_col)))
    return df.join(days, date_col, "left_semi")


CLAIM_FACT_COLUMNS = (
    "claim_id", "patient_id", "claim_date", "diagnosis_code", "procedure_code", "claim_amount", "approved_amount", "denied_amount", "claim_status", "provider_id",
)


def fact_claims(silver_claims: DataFrame, calendar: DataFrame, columns: Sequence[str] = CLAIM_FACT_COLUMNS) -> DataFrame:
    """Claims dated inside the calendar, with the denied amount; claims of unknown members stay.

    With fewer ``columns``, ``silver_claims`` needs only those that they are made of.
    """
    denied = F.when(F.col("claim_status") == "DENIED", F.col("claim_amount")).otherwise(F.lit(0)).cast("decimal(12,2)")
    return _in_calendar(silver_claims, "claim_date", calendar).select(*[denied.alias(c) if c == "denied_amount" else F.col(c) for c in columns])


def fact_encounters(silver_encounters: DataFrame, calendar: DataFrame) -> DataFrame:
    """Encounters admitted inside the calendar."""
    return _in_calendar(silver_encounters, "admit_date", calendar).select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        "encounter_type",
        "facility_id",
        "is_readmission",
        "length_of_stay_days",
    )
