"""The audited batch job over a few hand-made batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from vitalspark.operators import audit
from vitalspark.operators.bronze import new_hashes
from vitalspark.operators.dedup import keep_last
from vitalspark.plans.pipeline import BatchJob, load_bronze, read_bronze, states_at_refreshes
from vitalspark.plans.pipeline_tables import Tables, keyed_work_table, remove_work, work_table
from vitalspark.schemas import CLAIMS, ENCOUNTERS, PATIENTS

from .helpers import CLAIM, ENCOUNTER, PATIENT, feed_frame

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def _feeds(spark, bad_claims: int = 0):
    # Made-up feeds; the "??" statuses are deliberately invalid.
    patients = [{**PATIENT, "batch_date": D1}, {**PATIENT, "plan_type": "ppo", "batch_date": D2}]
    claims = [{**CLAIM, "claim_id": f"C{i}", "batch_date": D1, "line_no": i + 1} for i in range(10)]
    claims += [{**CLAIM, "claim_id": f"C{i}", "claim_status": "DENIED", "batch_date": D2, "line_no": i + 1} for i in range(5)]
    claims += [{**CLAIM, "claim_id": f"X{i}", "claim_status": "??", "batch_date": D2, "line_no": 100 + i} for i in range(bad_claims)]
    encounters = [{**ENCOUNTER, "batch_date": D1}]
    return {
        "patients": feed_frame(spark, PATIENTS, patients),
        "claims": feed_frame(spark, CLAIMS, claims),
        "encounters": feed_frame(spark, ENCOUNTERS, encounters),
    }


def test_reload_inserts_nothing(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    feed = _feeds(spark)["claims"]
    doubled = feed.unionByName(feed)  # a file delivered twice
    first = {r.source_file: r.rows_inserted for r in load_bronze(spark, doubled, CLAIMS, tables, "r1").collect()}
    second = {r.source_file: r.rows_inserted for r in load_bronze(spark, feed, CLAIMS, tables, "r2").collect()}
    assert sum(first.values()) == 15 and sum(second.values()) == 0
    assert read_bronze(spark, tables, CLAIMS).count() == 15


def test_reload_shuffles_hashes_instead_of_lines(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    feed = _feeds(spark)["claims"]
    load_bronze(spark, feed, CLAIMS, tables, "r1")
    found = new_hashes(feed, CLAIMS, read_bronze(spark, tables, CLAIMS))
    assert found.columns == ["batch_date", "digest"] and found.count() == 0
    more = feed.unionByName(feed_frame(spark, CLAIMS, [{**CLAIM, "claim_id": c, "batch_date": D1, "line_no": n} for n, c in ((50, "N1"), (51, "N1"), (52, "N2"))]))
    assert sum(r.rows_inserted for r in load_bronze(spark, more, CLAIMS, tables, "r2").collect()) == 2
    assert {r.line_no for r in read_bronze(spark, tables, CLAIMS).where("run_id = 'r2'").collect()} == {50, 52}


def test_failed_gate_stops_before_gold_but_keeps_silver(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    job = BatchJob(spark, tables)
    result = job.run(_feeds(spark, bad_claims=2))
    assert result.status == "FAILED" and "quality gate" in result.error
    assert [r["status"] for r in result.runs] == ["SUCCESS", "FAILED"]
    assert {s["batch_date"] for s in result.steps if s["step_name"].startswith("gold_")} == {D1}
    assert job.silver_table("claims").where("claim_status = 'DENIED'").count() == 5
    assert job.silver_table("claims").count() == job.gold_table("fact_claims").count() == 10
    assert job.gold_table("fact_claims").where("claim_status = 'DENIED'").count() == 0
    # The next run that passes brings what the failed one left behind, and only that run writes Gold.
    later = feed_frame(spark, CLAIMS, [{**CLAIM, "claim_id": "C9", "batch_date": dt.date(2025, 1, 3)}])
    feeds = {k: v.limit(0) for k, v in _feeds(spark).items()} | {"claims": later}
    assert job.run(feeds).status == "SUCCESS"
    assert job.gold_table("fact_claims").where("claim_status = 'DENIED'").count() == 5
    quarantined = spark.read.parquet(tables.audit("quarantine"))
    assert quarantined.filter(F.col("entity") == "claim").count() == 2


def test_feeds_without_rows_have_zero_counts(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    feeds = _feeds(spark)
    result = BatchJob(spark, tables).run(feeds | {"encounters": feeds["encounters"].limit(0)})
    assert result.status == "SUCCESS"
    steps = [s for s in result.steps if s["step_name"].endswith("encounters")]
    assert len(steps) == 6 and all(s["status"] == "SUCCESS" and s["rows_in"] == s["rows_out"] == 0 for s in steps)
    empty = BatchJob(spark, Tables(tempfile.mkdtemp(prefix="wh-"))).run({k: v.limit(0) for k, v in feeds.items()})
    assert (empty.status, empty.runs, empty.steps) == ("SUCCESS", [], [])


def test_older_failed_batch_fails_its_own_run_only(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    feeds = _feeds(spark)
    bad = feed_frame(spark, CLAIMS, [{**CLAIM, "claim_id": f"X{i}", "claim_status": "??", "batch_date": D1, "line_no": 200 + i} for i in range(3)])
    feeds["claims"] = feeds["claims"].unionByName(bad)
    result = BatchJob(spark, tables).run(feeds)
    assert result.status == "FAILED" and "quality gate" in result.error
    assert [r["status"] for r in result.runs] == ["FAILED", "SUCCESS"]
    judged = spark.read.parquet(tables.audit("quality_gate")).where("NOT passed").collect()
    assert [(r.run_id, r.entity, r.batch_date, r.rows_in, r.rows_rejected) for r in judged] == [(result.runs[0]["run_id"], "claims", D1, 13, 3)]
    assert [s["batch_date"] for s in result.steps if s["step_name"] == "gold_fact_claims"] == [D2]


def _write_csv(root, rel, header, rows):
    import csv
    import os

    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_a_run_removes_its_work_tables_only(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    kept = work_table(tables, spark.range(3).toDF("n"), "kept")
    BatchJob(spark, tables).run(_feeds(spark))
    assert [p.name for p in Path(tables.root, "work").iterdir()] == [Path(tables.work[0]).name]
    assert kept.count() == 3


def test_rows_kept_by_key_reach_silver_and_gold_without_a_shuffle(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    # Made-up arrivals: ten claims, each in six batches.
    rows = spark.range(60).selectExpr("concat('C', id % 10) AS claim_id", "date_add(DATE'2025-01-01', CAST(id DIV 10 AS INT)) AS batch_date", "'f' AS source_file", "id AS line_no")
    kept = keyed_work_table(tables, rows, "arrivals", "claim_id", 100_000)
    states = states_at_refreshes(kept.withColumn("refresh", F.col("batch_date")), "claim_id")
    for found, n in ((keep_last(kept, ["claim_id"], ["batch_date", "line_no"]), 10), (keep_last(states, ["claim_id"], ["refresh"]), 10), (states, 60)):
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == n
    name = tables.keyed[tables.work[0]]
    remove_work(spark, tables, 0)
    assert not spark.catalog.tableExists(name) and not list(Path(tables.root, "work").iterdir())


def test_one_batch_reads_only_its_own_bronze_files(spark):
    tables = Tables(tempfile.mkdtemp(prefix="wh-"))
    load_bronze(spark, _feeds(spark)["claims"], CLAIMS, tables, "r1")
    bronze = read_bronze(spark, tables, CLAIMS, [D2])
    assert bronze.count() == 5 and {r.batch_date for r in bronze.collect()} == {D2}
    assert all(f"batch_date={D2}" in f for f in bronze.inputFiles())
    assert read_bronze(spark, tables, CLAIMS, [dt.date(2025, 1, 3)]).count() == 0
