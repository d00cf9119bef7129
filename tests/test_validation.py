"""Record contracts: each rule just inside and just outside its bound."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from vitalspark.operators.bronze import normalize_feed
from vitalspark.operators.contracts import CLAIM_CONTRACT, ENCOUNTER_CONTRACT, PATIENT_CONTRACT, encounter_preclean
from vitalspark.operators.validation import rejection_rate, validate
from vitalspark.schemas import CLAIMS, ENCOUNTERS, PATIENTS

from .helpers import CLAIM, ENCOUNTER, PATIENT, feed_frame

# Every value below is made up for the tests, the malformed ones on purpose.
BATCH = dt.date(2025, 6, 17)
BASE = {PATIENTS: PATIENT, CLAIMS: CLAIM, ENCOUNTERS: ENCOUNTER}
CONTRACT = {PATIENTS: PATIENT_CONTRACT, CLAIMS: CLAIM_CONTRACT, ENCOUNTERS: ENCOUNTER_CONTRACT}


def judge(spark, spec, changes: list[dict]) -> list:
    """One validated row for each set of changes to the feed's valid record."""
    rows = [{**BASE[spec], **change, "batch_date": BATCH} for change in changes]
    df = normalize_feed(feed_frame(spark, spec, rows), spec)
    if spec is ENCOUNTERS:
        df = encounter_preclean(df)
    return validate(df, CONTRACT[spec]).orderBy("line_no").collect()


def assert_failures(spark, spec, cases: list[tuple[dict, str]]) -> None:
    """Each case names the fields that must fail, in order."""
    for (change, failed), row in zip(cases, judge(spark, spec, [c for c, _ in cases]), strict=True):
        assert row.failed_fields == failed.split() and row.is_valid is (not failed), change


def test_patient_rules(spark):
    day = dt.timedelta(days=1)
    assert_failures(spark, PATIENTS, [
        ({}, ""),
        ({"chronic_conditions": None}, ""),
        ({"date_of_birth": str(BATCH)}, ""),
        ({"date_of_birth": str(BATCH + day)}, "date_of_birth"),
        ({"date_of_birth": "1900-01-01T00:00:00"}, ""),
        ({"date_of_birth": "1899-12-31"}, "date_of_birth"),
        ({"date_of_birth": "2023-02-29"}, "date_of_birth"),
        ({"date_of_birth": "1957-11-30 08:15:00"}, "date_of_birth"),
        ({"date_of_birth": "1957-11-30\n"}, "date_of_birth"),
        ({"plan_start_date": "07/01/2019"}, "plan_start_date"),
        ({"gender": "M"}, ""),
        ({"gender": "m "}, "gender"),
        ({"plan_type": "Medicaid", "gender": "?"}, "gender plan_type"),
        ({"zip_code": "6061"}, "zip_code"),
        ({"zip_code": "60614-22031"}, "zip_code"),
        ({"last_name": "NULL"}, "last_name"),
        ({"last_name": "Null"}, ""),
        ({"patient_id": "", "first_name": "<NA>"}, "patient_id first_name"),
    ])


def test_claim_rules(spark):
    assert_failures(spark, CLAIMS, [
        ({}, ""),
        ({"approved_amount": "412.750"}, ""),
        ({"approved_amount": "412.7500001"}, "approved_amount"),
        ({"claim_amount": "-3", "approved_amount": "7"}, "claim_amount"),
        ({"claim_amount": "-1e-30", "approved_amount": "0"}, "claim_amount"),
        ({"claim_amount": "-0.00", "approved_amount": "0"}, ""),
        ({"claim_amount": "9999999999.995", "approved_amount": "0"}, "claim_amount"),
        ({"claim_amount": "4e400000000"}, "claim_amount"),
        ({"claim_amount": "412.75\n"}, "claim_amount"),
        ({"claim_amount": "Infinity"}, "claim_amount"),
        ({"claim_amount": "USD 412"}, "claim_amount"),
        ({"claim_amount": "4,127"}, "claim_amount"),
        ({"claim_status": "void"}, "claim_status"),
        ({"provider_id": None, "diagnosis_code": "n/a"}, "diagnosis_code provider_id"),
    ])


def test_encounter_rules(spark):
    assert_failures(spark, ENCOUNTERS, [
        ({}, ""),
        ({"discharge_date": ""}, ""),
        ({"discharge_date": "2025-05-07"}, ""),
        ({"discharge_date": "2025-05-06"}, "discharge_date"),
        ({"admit_date": "yesterday", "discharge_date": "2001-01-01"}, "admit_date"),
        ({"facility_id": "nan"}, "facility_id"),
    ])


def test_reasons_quote_the_value(spark):
    row = judge(spark, PATIENTS, [{"gender": "?", "date_of_birth": "1850-03-03"}])[0]
    assert row.rejection_reason == (
        "('date_of_birth',): Value error, date_of_birth implausibly old; ('gender',): Value error, invalid gender '?'"
    )
    assert judge(spark, PATIENTS, [{}])[0].rejection_reason is None


def test_amounts_round_half_away_from_zero(spark):
    cents = {
        "7": "7.00", "7.125": "7.13", "7.1e+01": "71.00", ".5": "0.50", "0.00499999999999999999999": "0.00", "9999999999.994": "9999999999.99",
        "1e-100000000": "0.00",
    }
    began = time.monotonic()
    rows = judge(spark, CLAIMS, [{"claim_amount": text, "approved_amount": "0"} for text in cents])
    assert [str(r.claim_amount) for r in rows] == list(cents.values())
    assert time.monotonic() - began < 60


def test_typed_values(spark):
    claim, patient = judge(spark, CLAIMS, [{}])[0], judge(spark, PATIENTS, [{}])[0]
    assert (claim.claim_status, patient.gender, patient.plan_type) == ("PAID", "O", "EPO")
    flags = {"True": True, "1": True, "tRUE": True, "yes": False, " 1": False, "1.0": False, None: False, "": False}
    rows = judge(spark, ENCOUNTERS, [{"is_readmission": flag} for flag in flags])
    assert [r.is_readmission for r in rows] == list(flags.values())


def test_good_and_bad_cover_the_input(spark):
    rows = [{**CLAIM, "claim_id": f"C{i}", "claim_status": "X" if i % 3 == 0 else "PAID"} for i in range(30)]
    df = validate(normalize_feed(feed_frame(spark, CLAIMS, rows), CLAIMS), CLAIM_CONTRACT)
    good = df.filter("is_valid").count()
    bad = df.filter(~F.col("is_valid")).count()
    assert good + bad == 30 and bad == 10
    rate = rejection_rate(df).first()
    assert rate.rows_in == 30 and rate.rows_rejected == 10


def test_rejection_rate_of_empty_input_is_zero(spark):
    df = validate(normalize_feed(feed_frame(spark, CLAIMS, []), CLAIMS), CLAIM_CONTRACT)
    assert rejection_rate(df).first().rejection_rate == 0.0
