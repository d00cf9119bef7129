"""The patient, claim and encounter record contracts.

Messages for the named business rules are fixed by the warehouse's quarantine
format; the remaining checks use one fixed message each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import is_negative, is_number, strict_date, strict_number, to_money
from .validation import Check, Contract, FieldContext, FieldRule

# Accepted values of the enumerated fields, compared after upper-casing.
GENDERS = ("M", "F", "O")
PLAN_TYPES = ("HMO", "PPO", "EPO", "POS")
CLAIM_STATUSES = ("SUBMITTED", "APPROVED", "DENIED", "PAID", "PENDING")

# Fixed messages of the generic checks.
MSG_REQUIRED = "Field required"
MSG_MIN_1 = "String should have at least 1 character"
MSG_MIN_5 = "String should have at least 5 characters"
MSG_MAX_10 = "String should have at most 10 characters"
MSG_DATE = "Input should be a valid date in the format YYYY-MM-DD"
MSG_NUMBER = "Input should be a valid number"
MSG_TOO_LARGE = "Input should be less than 10^10"
MSG_NEGATIVE = "Input should be greater than or equal to 0"

# Messages of the business rules, as quarantine reasons show them.
MSG_DOB_FUTURE = "Value error, date_of_birth is in the future"
MSG_DOB_OLD = "Value error, date_of_birth implausibly old"
MSG_OVER_APPROVED = "Value error, approved_amount exceeds claim_amount"
MSG_EARLY_DISCHARGE = "Value error, discharge_date precedes admit_date"


def _lit(msg: str) -> Column:
    return F.lit(msg)


def required(ctx: FieldContext) -> tuple[Column, Column]:
    return ctx.raw.isNull(), _lit(MSG_REQUIRED)


def min_length(n: int, msg: str) -> Check:
    return lambda ctx: (F.length(ctx.raw) < n, _lit(msg))


def max_length(n: int, msg: str) -> Check:
    return lambda ctx: (F.length(ctx.raw) > n, _lit(msg))


def is_date(ctx: FieldContext) -> tuple[Column, Column]:
    return ctx.raw.isNotNull() & ctx.parsed.isNull(), _lit(MSG_DATE)


def is_money(ctx: FieldContext) -> tuple[Column, Column]:
    # Only what doesn't fit is looked at again, to tell numbers from other text.
    return to_money(ctx.parsed).isNull(), F.when(is_number(ctx.raw), MSG_TOO_LARGE).otherwise(MSG_NUMBER)


def non_negative(ctx: FieldContext) -> tuple[Column, Column]:
    return is_negative(ctx.raw), _lit(MSG_NEGATIVE)


def one_of(values: tuple[str, ...]) -> Check:
    def check(ctx: FieldContext) -> tuple[Column, Column]:
        msg = F.concat(F.lit(f"Value error, invalid {ctx.name} '"), ctx.raw, F.lit("'"))
        return ~F.upper(ctx.raw).isin(*values), msg

    return check


def dob_not_after_batch(ctx: FieldContext) -> tuple[Column, Column]:
    return ctx.parsed > F.col("batch_date"), _lit(MSG_DOB_FUTURE)


def dob_not_before_1900(ctx: FieldContext) -> tuple[Column, Column]:
    return F.year(ctx.parsed) < 1900, _lit(MSG_DOB_OLD)


def approved_within_claimed(ctx: FieldContext) -> tuple[Column, Column]:
    # Compared unrounded, and only when the claimed amount itself passed. Valid rows end at the first condition.
    claimed = ctx.parsed_values["claim_amount"]
    fails = (ctx.parsed > claimed) & to_money(claimed).isNotNull() & ~is_negative(F.col("raw_claim_amount"))
    return fails, _lit(MSG_OVER_APPROVED)


def discharge_not_before_admit(ctx: FieldContext) -> tuple[Column, Column]:
    fails = ctx.passed("admit_date") & (ctx.parsed < ctx.parsed_values["admit_date"])
    return fails, _lit(MSG_EARLY_DISCHARGE)


_REQ_DATE = (required, is_date)
_MONEY = (required, is_money, non_negative)


def _upper(c: Column) -> Column:
    return F.upper(c)


PATIENT_CONTRACT = Contract(
    entity="patient",
    fields=(
        FieldRule("patient_id", (required, min_length(1, MSG_MIN_1))),
        FieldRule("first_name", (required,)),
        FieldRule("last_name", (required,)),
        FieldRule("date_of_birth", (*_REQ_DATE, dob_not_after_batch, dob_not_before_1900), strict_date),
        FieldRule("gender", (required, one_of(GENDERS)), typed=_upper),
        FieldRule("plan_type", (required, one_of(PLAN_TYPES)), typed=_upper),
        FieldRule("plan_start_date", _REQ_DATE, strict_date),
        FieldRule("zip_code", (required, min_length(5, MSG_MIN_5), max_length(10, MSG_MAX_10))),
        FieldRule("chronic_conditions"),
    ),
)

CLAIM_CONTRACT = Contract(
    entity="claim",
    fields=(
        FieldRule("claim_id", (required, min_length(1, MSG_MIN_1))),
        FieldRule("patient_id", (required, min_length(1, MSG_MIN_1))),
        FieldRule("encounter_id", (required,)),
        FieldRule("claim_date", _REQ_DATE, strict_date),
        FieldRule("diagnosis_code", (required,)),
        FieldRule("procedure_code"),
        FieldRule("claim_amount", _MONEY, strict_number, to_money),
        FieldRule("approved_amount", (*_MONEY, approved_within_claimed), strict_number, to_money),
        FieldRule("claim_status", (required, one_of(CLAIM_STATUSES)), typed=_upper),
        FieldRule("provider_id", (required,)),
    ),
)

ENCOUNTER_CONTRACT = Contract(
    entity="encounter",
    fields=(
        FieldRule("encounter_id", (required, min_length(1, MSG_MIN_1))),
        FieldRule("patient_id", (required, min_length(1, MSG_MIN_1))),
        FieldRule("admit_date", _REQ_DATE, strict_date),
        FieldRule("discharge_date", (is_date, discharge_not_before_admit), strict_date),
        FieldRule("encounter_type", (required,)),
        FieldRule("facility_id", (required,)),
        FieldRule("is_readmission"),
    ),
)

CONTRACTS = {"patients": PATIENT_CONTRACT, "claims": CLAIM_CONTRACT, "encounters": ENCOUNTER_CONTRACT}


def readmission_flag(c: Column) -> Column:
    """Strict boolean: true only for 'true' or '1' in any letter case; never null."""
    return F.coalesce(F.lower(c).isin("true", "1"), F.lit(False))


def encounter_preclean(df: DataFrame) -> DataFrame:
    """Blank discharge dates become null and the readmission flag a strict boolean."""
    return df.withColumn("discharge_date", F.nullif(F.col("discharge_date"), F.lit(""))).withColumn(
        "is_readmission", readmission_flag(F.col("is_readmission"))
    )
