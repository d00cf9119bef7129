"""Silver merges: keep-last, upserts and versioned patient history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalspark.functions.dates import batch_run_time
from vitalspark.operators.dedup import keep_last
from vitalspark.operators.merge import history_merge, upsert
from vitalspark.plans.warehouse import Warehouse
from vitalspark.schemas import CLAIMS, PATIENT_TRACKED, PATIENTS

from .helpers import CLAIM, PATIENT, feed_frame, row_set


def _warehouse(spark, patients=(), claims=()):
    return Warehouse(
        spark,
        {
            "patients": feed_frame(spark, PATIENTS, list(patients)),
            "claims": feed_frame(spark, CLAIMS, list(claims)),
            "encounters": spark.createDataFrame([], "encounter_id string"),
        },
    )


def test_keep_last_takes_largest_order(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 1, "w")], "k string, o int, v string")
    out = {r.k: r.v for r in keep_last(df, ["k"], ["o"]).collect()}
    assert out == {"a": "y", "b": "w"}


def test_valid_row_beats_later_invalid_row(spark):
    rows = [
        {**CLAIM, "claim_status": "PAID", "line_no": 1},
        {**CLAIM, "claim_status": "BROKEN", "line_no": 2},
    ]
    wh = _warehouse(spark, claims=rows)
    out = wh.silver_claims.collect()
    assert len(out) == 1 and out[0].claim_status == "PAID"


def test_upsert_overwrites_with_nulls(spark):
    rows = [
        {**CLAIM, "procedure_code": "CPT-9", "batch_date": dt.date(2025, 1, 1)},
        {**CLAIM, "procedure_code": None, "batch_date": dt.date(2025, 1, 2)},
    ]
    out = _warehouse(spark, claims=rows).silver_claims.collect()
    assert len(out) == 1 and out[0].procedure_code is None
    assert out[0].updated_at == dt.datetime(2025, 1, 2, 2, 0)


def test_late_arrival_wins_over_later_claim_date(spark):
    rows = [
        {**CLAIM, "claim_date": "2025-06-01", "approved_amount": "10", "batch_date": dt.date(2025, 1, 1)},
        {**CLAIM, "claim_date": "2024-01-01", "approved_amount": "20", "batch_date": dt.date(2025, 2, 1)},
    ]
    out = _warehouse(spark, claims=rows).silver_claims.first()
    assert str(out.approved_amount) == "20.00"


def test_upsert_is_order_independent_and_idempotent(spark):
    schema = "k string, batch_date date, source_file string, line_no long, v string"
    a = spark.createDataFrame([("1", dt.date(2025, 1, 1), "f", 1, "old"), ("2", dt.date(2025, 1, 1), "f", 2, "keep")], schema)
    b = spark.createDataFrame([("1", dt.date(2025, 1, 2), "g", 1, "new")], schema)
    forward = row_set(upsert(upsert(None, a, "k"), b, "k").collect())
    backward = row_set(upsert(upsert(None, b, "k"), a, "k").collect())
    twice = row_set(upsert(upsert(upsert(None, a, "k"), b, "k"), b, "k").collect())
    assert forward == backward == twice
    assert {r[0]: r[-1] for r in forward} == {"1": "new", "2": "keep"}


PLANS = ["HMO", "hmo", "PPO", None, "HMO"]


def _plan_batches():
    rows = []
    for day, plan in enumerate(PLANS, start=1):
        if plan is not None:
            rows.append({**PATIENT, "plan_type": plan, "batch_date": dt.date(2025, 1, day), "line_no": 1})
    return rows


def test_history_opens_versions_only_on_change(spark):
    wh = _warehouse(spark, patients=_plan_batches())
    hist = wh.patient_history.orderBy("effective_from").collect()
    assert [r.plan_type for r in hist] == ["HMO", "PPO", "HMO"]
    assert [r.is_current for r in hist] == [False, False, True]
    assert hist[0].effective_to == hist[1].effective_from == dt.datetime(2025, 1, 3, 2, 0)
    assert hist[1].effective_to == hist[2].effective_from == dt.datetime(2025, 1, 5, 2, 0)
    assert hist[2].effective_to is None
    assert len({r.surrogate_key for r in hist}) == 3


def _observations(spark, wh):
    return wh.patient_observations()


def test_history_batch_by_batch_equals_set_based(spark):
    wh = _warehouse(spark, patients=_plan_batches())
    obs = wh.patient_observations()
    expected = row_set(wh.patient_history.collect())
    history = None
    opened = []
    for day in range(1, 6):
        batch = obs.filter(F.col("effective_from") == batch_run_time(F.lit(dt.date(2025, 1, day))))
        before = 0 if history is None else history.count()
        history = history_merge(history, batch, "patient_id", PATIENT_TRACKED)
        history = spark.createDataFrame(history.collect(), history.schema)
        opened.append(history.count() - before)
    assert opened == [1, 0, 1, 0, 1]
    assert row_set(history.collect()) == expected
    # Re-applying any batch opens nothing.
    again = history_merge(history, obs, "patient_id", PATIENT_TRACKED)
    assert row_set(again.collect()) == expected


def test_null_equals_null_in_tracked_attributes(spark):
    rows = [
        {**PATIENT, "chronic_conditions": None, "batch_date": dt.date(2025, 1, 1)},
        {**PATIENT, "chronic_conditions": "", "batch_date": dt.date(2025, 1, 2)},
        {**PATIENT, "chronic_conditions": "I10", "batch_date": dt.date(2025, 1, 3)},
    ]
    hist = _warehouse(spark, patients=rows).patient_history.orderBy("effective_from").collect()
    assert [r.chronic_conditions for r in hist] == [None, "I10"]


def test_last_valid_row_per_batch_wins(spark):
    rows = [
        {**PATIENT, "plan_type": "HMO", "line_no": 1},
        {**PATIENT, "plan_type": "PPO", "line_no": 2},
        {**PATIENT, "plan_type": "BAD", "line_no": 3},
    ]
    hist = _warehouse(spark, patients=rows).patient_history.collect()
    assert [r.plan_type for r in hist] == ["PPO"]


def test_one_current_version_and_touching_intervals(spark, small_folder):
    hist = Warehouse.from_folder(spark, small_folder).patient_history
    assert hist.groupBy("patient_id").agg(F.count_if("is_current").alias("c")).filter("c <> 1").count() == 0
    nxt = hist.alias("a").join(
        hist.alias("b"), (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.effective_to") == F.col("b.effective_from"))
    )
    closed = hist.filter(F.col("effective_to").isNotNull()).count()
    assert nxt.count() == closed


def test_same_batch_files_in_any_order(spark):
    day = dt.date(2025, 1, 1)
    early = {**PATIENT, "plan_type": "HMO", "batch_date": day, "source_file": "landing/2025-01-01/patients_a.csv", "line_no": 1}
    late = {**PATIENT, "plan_type": "PPO", "batch_date": day, "source_file": "landing/2025-01-01/patients_b.csv", "line_no": 1}
    obs_early = _warehouse(spark, patients=[early]).patient_observations()
    obs_late = _warehouse(spark, patients=[late]).patient_observations()
    forward = history_merge(history_merge(None, obs_early, "patient_id", PATIENT_TRACKED), obs_late, "patient_id", PATIENT_TRACKED)
    backward = history_merge(history_merge(None, obs_late, "patient_id", PATIENT_TRACKED), obs_early, "patient_id", PATIENT_TRACKED)
    assert [r.plan_type for r in forward.collect()] == ["PPO"]
    assert row_set(forward.collect()) == row_set(backward.collect())
