"""Physical plan checks: no Python in the data path, no unbounded single-partition step, pruning."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from vitalspark.operators.bronze import expand_payload
from vitalspark.plans import reports as R
from vitalspark.plans.pipeline import load_bronze, read_bronze
from vitalspark.plans.pipeline_tables import Tables
from vitalspark.plans.warehouse import Warehouse
from vitalspark.schemas import CLAIMS
from vitalspark.sources.feeds import read_table

def keyed_claims(spark, folder):
    return Warehouse.from_folder(spark, folder).silver_claims


def patient_history(spark, folder):
    return Warehouse.from_folder(spark, folder).patient_history


def member_dimension(spark, folder):
    return Warehouse.from_folder(spark, folder).dim_patient()


REPORTS = [
    R.validate_claims,
    keyed_claims,
    patient_history,
    member_dimension,
    R.monthly_cost_trend,
    R.chronic_condition_cost,
    R.readmission_rate_by_facility,
    R.patient_cost_ranking,
    R.denial_analysis,
    R.approved_by_plan_month,
    R.top_condition_cost_share,
    R.orphan_claims,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_python_evaluation(spark, small_folder, query):
    plan = plan_of(query(spark, small_folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ranking_only_gathers_the_bucket_table(spark, small_folder):
    lines = plan_of(R.patient_cost_ranking(spark, small_folder)).split("\n")
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(single) == 1
    below = lines[single[0] + 1]
    assert "HashAggregate(keys=[_b" in below


def test_member_windows_are_partitioned_by_member(spark, small_folder):
    plan = plan_of(patient_history(spark, small_folder))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("patient_id" in line for line in windows)
    assert "SinglePartition" not in plan


def test_bronze_batch_scan_prunes_partitions_and_columns(spark, small_folder):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    load_bronze(spark, read_table(spark, small_folder, CLAIMS.table), CLAIMS, tables, str(uuid.uuid4()))
    import datetime as dt

    df = expand_payload(read_bronze(spark, tables, CLAIMS, [dt.date(2025, 3, 4)]), CLAIMS).select("source_file", "claim_id")
    scan = [line for line in plan_of(df).split("\n") if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "2025-03-04" in scan
    assert "row_hash" not in scan.split("ReadSchema:")[1] and "run_id" not in scan.split("ReadSchema:")[1]


def test_health_views_read_only_needed_columns(spark, small_folder):
    plan = plan_of(R.file_health(spark, small_folder))
    run_scan = [line for line in plan.split("\n") if "FileScan" in line and "run_log" in line][0]
    schema = run_scan.split("ReadSchema:")[1]
    assert "started_at" not in schema and "error_message" not in schema


def test_cost_trend_merges_only_the_values_it_needs(spark, small_folder):
    merges = [line for line in plan_of(R.monthly_cost_trend(spark, small_folder)).split("\n") if "partial_max(struct(" in line]
    assert merges and not [line for line in merges if "diagnosis_code" in line or "provider_id" in line]


def test_calendar_counts_read_stored_facts(spark, small_folder):
    files = R.calendar_dropped_facts(spark, small_folder).inputFiles()
    assert files and not [f for f in files if small_folder in f]
