"""Report measures over the views: pooled ratios, growth and shares.

The inputs are views with one row per month, facility or member; measures are
aggregations over them, optionally per caller-chosen grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(22,2)"


def _ratio(num: str, den: str) -> F.Column:
    return F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double"))


def _grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def total_approved(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _grouped(monthly, by).agg(F.sum("total_approved").cast(TOTAL).alias("total_approved"))


def pmpm(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approved cost over the sum of monthly claimant counts."""
    return _grouped(monthly, by).agg(_ratio("total_approved", "members_with_claims").alias("pmpm"))


def readmission_rate(by_facility: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _grouped(by_facility, by).agg(_ratio("readmissions", "total_encounters").alias("readmission_rate"))


def denial_rate(denials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _grouped(denials, by).agg(_ratio("denied_claims", "total_claims").alias("denial_rate"))


def _growth(monthly: DataFrame, months_back: int, prior_name: str, growth_name: str) -> DataFrame:
    """Relative change against the calendar month ``months_back`` earlier; gaps are not skipped."""
    cur = monthly.select("month", "total_approved")
    prior = monthly.select(
        F.add_months("month", months_back).alias("month"), F.col("total_approved").alias(prior_name)
    )
    joined = cur.join(prior, "month", "left")
    growth = F.when(
        F.col(prior_name) != 0,
        (F.col("total_approved") - F.col(prior_name)).cast("double") / F.col(prior_name).cast("double"),
    )
    return joined.select("month", "total_approved", prior_name, growth.alias(growth_name)).orderBy("month")


def mom_cost_growth(monthly: DataFrame) -> DataFrame:
    return _growth(monthly, 1, "prior_total_approved", "mom_growth")


def yoy_cost_growth(monthly: DataFrame) -> DataFrame:
    return _growth(monthly, 12, "year_ago_total_approved", "yoy_growth")


def pmpm_12_month_trend(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Rolling PMPM over the ``months`` calendar months ending with each month."""
    idx = F.year("month") * 12 + F.month("month")
    # One row per month: the unpartitioned window is bounded by the months covered.
    trailing = Window.orderBy("_idx").rangeBetween(-(months - 1), 0)
    return (
        monthly.withColumn("_idx", idx)
        .select(
            "month",
            F.count(F.lit(1)).over(trailing).cast("int").alias("months_present"),
            F.try_divide(
                F.sum("total_approved").over(trailing).cast("double"),
                F.sum("members_with_claims").over(trailing).cast("double"),
            ).alias("pmpm_12m"),
        )
        .orderBy("month")
    )


def top_cost_band_amount(ranking: DataFrame, pct: float = 10.0) -> DataFrame:
    """Approved amount of members whose rounded cumulative share is at most ``pct``."""
    return ranking.agg(
        F.sum(F.when(F.col("cumulative_cost_pct") <= F.lit(pct), F.col("total_approved"))).cast(TOTAL).alias("top_band_amount")
    )


def top_member_cost_share(ranking: DataFrame, percents: Sequence[int] = (5, 10)) -> DataFrame:
    """Share of spend from the costliest p percent of ranked members, ties at the cut included.

    The ranking is checkpointed first, since both the member count and the
    shares read it. The cut is ceil(p × n / 100) ranks, done in integer arithmetic so that, for
    example, 10% of 30 members is exactly 3.
    """
    ranking = ranking.checkpoint()
    n = ranking.count()
    cuts = {p: (p * n + 99) // 100 for p in percents}
    aggs = [F.sum("total_approved").alias("_all")]
    for p, k in cuts.items():
        top = F.col("cost_rank") <= F.lit(k)
        aggs += [F.count_if(top).alias(f"_n{p}"), F.sum(F.when(top, F.col("total_approved"))).alias(f"_s{p}")]
    wide = ranking.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p / 100).alias("p"),
                    F.col(f"_n{p}").cast("long").alias("top_members"),
                    F.coalesce(F.col(f"_s{p}"), F.lit(0)).cast(TOTAL).alias("top_amount"),
                )
                for p in cuts
            ]
        )
    )
    out = wide.select(rows.alias("r"), "_all").select("r.*", "_all")
    share = F.when(F.col("_all") != 0, F.col("top_amount").cast("double") / F.col("_all").cast("double"))
    return out.select("p", "top_members", "top_amount", share.alias("cost_share"))
