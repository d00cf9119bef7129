"""Streaming loaders: results after a stop and restart equal the batch tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from vitalspark.plans.pipeline import read_bronze
from vitalspark.plans.pipeline_tables import Tables
from vitalspark.plans.warehouse import Warehouse
from vitalspark.schemas import CLAIMS, SILVER_CLAIM_COLUMNS
from vitalspark.streaming import loaders

from .helpers import CLAIM, feed_frame, row_set

DAYS = [dt.date(2025, 1, d) for d in range(1, 5)]


def _claim_rows():
    rows = []
    for i, day in enumerate(DAYS):
        src = f"landing/{day}/claims_t.csv"
        rows += [
            {**CLAIM, "claim_id": "C1", "approved_amount": str(10 + i), "batch_date": day, "source_file": src, "line_no": 1},
            {**CLAIM, "claim_id": f"N{i}", "batch_date": day, "source_file": src, "line_no": 2},
            {**CLAIM, "claim_id": "C1", "claim_status": "??", "batch_date": day, "source_file": src, "line_no": 3},
        ]
    return rows


def _drops(spark, spec, rows, root):
    """One Parquet file per delivery, in arrival order; the second day is delivered twice."""
    paths = []
    frame = feed_frame(spark, spec, rows)
    for i, day in enumerate(DAYS):
        for copy in range(2 if i == 1 else 1):
            path = os.path.join(root, f"drop_{i}_{copy}")
            frame.filter(F.col("batch_date") == F.lit(day)).coalesce(1).write.parquet(path)
            paths.append(path)
    return paths


def _run_in_two_phases(spark, spec, rows, start):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    tables = Tables(os.path.join(root, "warehouse"))
    drops = _drops(spark, spec, rows, os.path.join(root, "staging"))
    half = len(drops) // 2
    for n, phase in enumerate((drops[:half], drops[half:])):
        for k, src in enumerate(phase):
            part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
            target = os.path.join(landing, f"{n}{k:04d}.parquet")
            os.rename(os.path.join(src, part), target)
            os.utime(target, (1_700_000_000 + 10 * (n * 100 + k),) * 2)
        query = start(loaders.feed_stream(spark, landing, spec, files_per_trigger=1), tables, os.path.join(root, "checkpoint"))
        query.awaitTermination()
    return tables


def test_bronze_stream_collapses_redeliveries(spark):
    rows = _claim_rows()
    tables = _run_in_two_phases(spark, CLAIMS, rows, lambda s, t, c: loaders.start_bronze_stream(s, CLAIMS, t, c))
    bronze = read_bronze(spark, tables, CLAIMS)
    assert bronze.count() == len(rows)
    assert bronze.select("batch_date", "row_hash").distinct().count() == len(rows)


def test_claims_stream_equals_batch_upsert(spark):
    rows = _claim_rows()
    tables = _run_in_two_phases(spark, CLAIMS, rows, lambda s, t, c: loaders.start_upsert_stream(s, CLAIMS, t, c))
    streamed = loaders.keyed_table(spark, tables, "claims", SILVER_CLAIM_COLUMNS)
    wh = Warehouse(spark, {"claims": feed_frame(spark, CLAIMS, rows)})
    assert row_set(streamed.collect()) == row_set(wh.silver_claims.collect())
    assert {r.claim_id: str(r.approved_amount) for r in streamed.collect()}["C1"] == "13.00"


def test_many_small_files_make_few_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed_frame(spark, CLAIMS, _claim_rows() * 12).repartition(100).write.parquet(f"{root}/landing")
    seen = []
    loaders._run(loaders.feed_stream(spark, f"{root}/landing", CLAIMS), lambda batch, _: seen.append(batch.count()), f"{root}/checkpoint", True).awaitTermination()
    assert seen == [144]
