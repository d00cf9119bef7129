"""Gold schema and report semantics on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitalspark.functions.dates import age_band, completed_years
from vitalspark.functions.rounding import round_ratio
from vitalspark.operators import gold, measures
from vitalspark.operators.analytics import patient_cost_ranking
from vitalspark.operators.ranking import rank_descending


def test_calendar_span_and_iso_week(spark):
    cal = gold.dim_date(spark, 2022, 2027)
    assert cal.count() == 2191
    first = cal.filter(F.col("date_key") == F.lit(dt.date(2022, 1, 1))).first()
    assert first.is_weekend and first.week_of_year == 52 and first.year == 2022
    assert first.month_name == "January  " and len(first.month_name) == 9


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2025, 2, 28)), (dt.date(2000, 2, 29), dt.date(2025, 3, 1)), (dt.date(2000, 1, 1), dt.date(2018, 1, 1))],
        "b date, a date",
    )
    out = df.select(completed_years("b", "a").alias("age")).collect()
    assert [r.age for r in out] == [24, 25, 18]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in (0, 17, 18, 34, 35, 49, 50, 64, 65, 99)], "a int")
    assert [r.b for r in df.select(age_band("a").alias("b")).collect()] == [
        "0-17", "0-17", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+", "65+"
    ]


def test_chronic_condition_counts(spark):
    df = spark.createDataFrame([(None,), ("",), ("I10",), ("I10|I10",), ("I10|",), ("|",)], "c string")
    out = [r.n for r in df.select(gold.chronic_condition_count(F.col("c")).alias("n")).collect()]
    assert out == [0, 0, 1, 2, 2, 2]


def test_facts_outside_calendar_are_dropped(spark):
    cal = gold.dim_date(spark, 2022, 2027)
    claims = spark.createDataFrame(
        [("a", dt.date(2021, 12, 31), "DENIED", Decimal("5.00")), ("b", dt.date(2022, 1, 1), "DENIED", Decimal("5.00")), ("c", dt.date(2027, 12, 31), "PAID", Decimal("7.00"))],
        "claim_id string, claim_date date, claim_status string, claim_amount decimal(12,2)",
    ).select("*", *[F.lit(None).cast(t).alias(c) for c, t in [("patient_id", "string"), ("diagnosis_code", "string"), ("procedure_code", "string"), ("approved_amount", "decimal(12,2)"), ("provider_id", "string")]])
    out = {r.claim_id: r.denied_amount for r in gold.fact_claims(claims, cal).collect()}
    assert out == {"b": Decimal("5.00"), "c": Decimal("0.00")}


def test_rounding_is_half_away_from_zero_and_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (-1, 8), (123456785, 10**9)], "n long, d long")
    out = [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert out == [Decimal("0.13"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"), None, Decimal("-0.13"), Decimal("0.12")]


def _members(spark, totals):
    facts = spark.createDataFrame(
        [(f"P{i}", Decimal(t)) for i, t in enumerate(totals)], "patient_id string, approved_amount decimal(12,2)"
    ).withColumn("claim_date", F.lit(dt.date(2024, 1, 1)))
    dims = spark.createDataFrame(
        [(f"P{i}", f"N{i}", "18-34", "HMO", False, True) for i in range(len(totals))],
        "patient_id string, full_name string, age_band string, plan_type string, is_chronic boolean, is_current boolean",
    )
    return facts, dims


def test_ranking_ties_share_rank_and_cumulative(spark):
    facts, dims = _members(spark, ["5", "5", "1"])
    out = patient_cost_ranking(facts, dims).collect()
    assert [r.cost_rank for r in out] == [1, 1, 3]
    assert [str(r.cumulative_cost_pct) for r in out] == ["90.9", "90.9", "100.0"]


def test_bucketed_rank_matches_brute_force(spark):
    values = [(i * 37) % 101 for i in range(500)] + [50] * 200 + [0] * 100
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)], "id int, v decimal(12,2)")
    ranked = {r.id: (r.cost_rank, r.cum_value) for r in rank_descending(df, "v", buckets=16).collect()}
    for i, v in enumerate(values):
        rank = 1 + sum(1 for w in values if w > v)
        cum = sum(w for w in values if w >= v)
        assert ranked[i] == (rank, cum), (i, v)


def test_month_over_month_does_not_skip_gaps(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), Decimal("10.00"), 1), (dt.date(2024, 3, 1), Decimal("20.00"), 2)],
        "month date, total_approved decimal(22,2), members_with_claims long",
    )
    out = measures.mom_cost_growth(monthly).collect()
    assert [r.mom_growth for r in out] == [None, None]
    trend = measures.pmpm_12_month_trend(monthly).collect()
    assert [r.months_present for r in trend] == [1, 2]
    assert trend[1].pmpm_12m == 10.0


def test_top_member_share_cut_is_exact(spark):
    facts, dims = _members(spark, [str(v) for v in range(1, 31)])
    out = {r.p: r for r in measures.top_member_cost_share(patient_cost_ranking(facts, dims)).collect()}
    assert out[0.1].top_members == 3 and out[0.05].top_members == 2
    assert out[0.1].top_amount == Decimal("87.00")


def test_top_band_amount_is_null_when_none_qualify(spark):
    facts, dims = _members(spark, ["5", "5"])
    out = measures.top_cost_band_amount(patient_cost_ranking(facts, dims)).first()
    assert out.top_band_amount is None
