"""Reports through time, and Gold behind the quality gate, against plain replays of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from vitalspark.operators.analytics import monthly_cost_trend
from vitalspark.plans import care_reports
from vitalspark.plans.warehouse import Warehouse
from vitalspark.schemas import FEEDS

from .helpers import CLAIM, ENCOUNTER, PATIENT, feed_frame, row_set


@pytest.fixture(scope="module")
def warehouse(spark, small_folder):
    return Warehouse.from_folder(spark, small_folder)


def test_claims_carry_the_version_of_their_day(spark, small_folder, warehouse):
    versions = defaultdict(list)
    for v in warehouse.patient_history.collect():
        versions[v.patient_id].append(v)
    expected = []
    for c in warehouse.fact_claims.collect():
        end = dt.datetime.combine(c.claim_date + dt.timedelta(1), dt.time())
        held = [v for v in versions[c.patient_id] if v.effective_from < end and (v.effective_to is None or v.effective_to >= end)]
        assert len(held) < 2
        v = held[0] if held else None
        expected.append((c.claim_id, c.patient_id, c.claim_date, c.approved_amount, *(v and (v.plan_type, v.zip_code, v.chronic_conditions, v.effective_from) or [None] * 4)))
    assert row_set(care_reports.claims_with_member_version(spark, small_folder).collect()) == row_set(expected)


def plain_readmissions(stays):
    stays = [s for s in stays if s.encounter_type.upper() == "INPATIENT"]
    found = defaultdict(lambda: [0, 0, 0, 0])
    for s in stays:
        derived = any(
            t.patient_id == s.patient_id and t.admit_date < s.admit_date and t.discharge_date and 0 <= (s.admit_date - t.discharge_date).days <= 30 for t in stays
        )
        for k, counts in enumerate((True, derived, s.is_readmission, derived and s.is_readmission)):
            found[s.facility_id][k] += counts
    return [(f, *n, n[1] / n[0]) for f, n in found.items()]


def test_readmissions(spark, small_folder, warehouse):
    assert row_set(care_reports.thirty_day_readmissions(spark, small_folder).collect()) == row_set(plain_readmissions(warehouse.fact_encounters.collect()))


def test_readmissions_at_the_edges(spark):
    """Same-day stays, stays of one day, open and overlapping stays, and both ends of the 30 days. Made-up stays."""
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n) if n is not None else None
    spans = {"a": [(0, 0), (0, 0), (0, 5)], "b": [(0, 0), (30, 31), (62, None), (70, 71)], "c": [(0, 10), (5, 7), (7, 7), (10, 12)], "d": [(0, 1), (32, 33)]}
    rows = [(p, day(a), day(b), "Inpatient" if k else "INPATIENT", f"F{k % 2}", k % 2 == 0) for p, own in spans.items() for k, (a, b) in enumerate(own)]
    rows.append(("a", day(3), day(4), "ER", "F0", True))
    stays = spark.createDataFrame(rows, "patient_id string, admit_date date, discharge_date date, encounter_type string, facility_id string, is_readmission boolean")
    assert row_set(care_reports.readmissions(stays).collect()) == row_set(plain_readmissions(stays.collect()))


def test_backlog_names_the_next_valid_arrival(spark, small_folder, warehouse):
    expected = []
    for name, spec in FEEDS.items():
        rows = sorted(warehouse.validated(name).collect(), key=lambda r: (r.batch_date, r.source_file, r.line_no))
        for k, r in enumerate(rows):
            if not r.is_valid:
                key = r[f"raw_{spec.key}"]
                later = (v.batch_date for v in rows[k + 1 :] if v.is_valid and v[f"raw_{spec.key}"] == key)
                expected.append((spec.entity, r.source_file, r.line_no, r.batch_date, key, next(later, None) if key else None))
    assert any(r[-1] for r in expected)
    assert row_set(care_reports.quarantine_backlog(spark, small_folder).collect()) == row_set(expected)


def test_backlog_checks_the_feed_once(spark, tmp_path):
    lines = {
        "patients": [{**PATIENT, "gender": "?"}, PATIENT],
        "claims": [{**CLAIM, "claim_id": None}, {**CLAIM, "claim_status": "?"}, {**CLAIM, "claim_id": "C2"}, CLAIM],
        "encounters": [ENCOUNTER, {**ENCOUNTER, "admit_date": "?"}],
    }
    for name, spec in FEEDS.items():
        feed_frame(spark, spec, lines[name]).write.parquet(f"{tmp_path}/{spec.table}.parquet")
    backlog = care_reports.quarantine_backlog(spark, str(tmp_path))
    # Rejected rows and the lines that may resolve them are stored by now; the feeds aren't read again.
    assert backlog.inputFiles() and not [f for f in backlog.inputFiles() if str(tmp_path) in f]
    day = dt.date(2025, 1, 1)
    expected = [("patient", 1, day), ("claim", 1, None), ("claim", 2, day), ("encounter", 2, None)]
    assert row_set(backlog.select("entity", "line_no", "resolved_batch").collect()) == row_set(expected)


def test_enrollment_runs_on_through_every_month(spark, small_folder, warehouse):
    starts, approved = {}, {r.month: r.total_approved for r in monthly_cost_trend(warehouse.fact_claims).collect()}
    for v in warehouse.patient_history.collect():
        starts[v.patient_id] = min(v.plan_start_date, starts.get(v.patient_id, v.plan_start_date))
    month, last, expected, before = min(starts.values()).replace(day=1), warehouse.patient_as_of, [], 0
    while month <= last:
        following = (month + dt.timedelta(32)).replace(day=1)
        enrolled = sum(s < following for s in starts.values())
        cost = approved.get(month, 0)
        expected.append((month, enrolled, enrolled - before, float(cost), float(cost) / enrolled))
        month, before = following, enrolled
    got = care_reports.member_month_enrollment(spark, small_folder).collect()
    assert row_set([(*r[:3], float(r[3]), r[4]) for r in got]) == row_set(expected)


def test_provider_shares(spark, small_folder, warehouse):
    counts = defaultdict(lambda: defaultdict(int))
    for c in warehouse.fact_claims.collect():
        counts[c.claim_date.replace(day=1)][c.provider_id] += 1
    expected = [(m, p, n, n / sum(own.values()), max(own.values()) / sum(own.values())) for m, own in counts.items() for p, n in own.items()]
    assert row_set(care_reports.claim_provider_month_skew(spark, small_folder).collect()) == row_set(expected)
