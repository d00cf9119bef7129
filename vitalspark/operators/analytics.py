"""Business views over the Gold star schema.

Each view is a grouped aggregation. Claims are pre-aggregated per member before
any join with the member dimension, so a member with a very large share of all
claims is reduced map-side before the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, quarter_start
from ..functions.rounding import round_ratio
from .ranking import cumulative_pct, rank_descending

TOTAL = "decimal(22,2)"


def _denied() -> F.Column:
    return F.col("claim_status") == "DENIED"


def diagnosis_group(c: str = "diagnosis_code") -> F.Column:
    """First three characters of the diagnosis code, as given."""
    return F.substring(F.col(c), 1, 3)


def monthly_cost_trend(fact_claims: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per claim month: claimants, claims, claimed and approved totals, approved per claimant."""
    members = F.approx_count_distinct("patient_id", rsd) if approximate else F.count_distinct("patient_id")
    agg = fact_claims.groupBy(month_start("claim_date").alias("month")).agg(
        members.cast("long").alias("members_with_claims"),
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount").cast(TOTAL).alias("total_claimed"),
        F.sum("approved_amount").cast(TOTAL).alias("total_approved"),
    )
    return agg.withColumn(
        "pmpm_approved", F.try_divide(F.col("total_approved").cast("double"), F.col("members_with_claims").cast("double"))
    ).orderBy("month")


def chronic_condition_cost(fact_claims: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per diagnosis group: patients affected, claims, approved total and mean approved per claim."""
    patients = F.approx_count_distinct("patient_id", rsd) if approximate else F.count_distinct("patient_id")
    agg = fact_claims.groupBy(diagnosis_group().alias("diagnosis_group")).agg(
        F.greatest(patients.cast("long"), F.lit(1).cast("long")).alias("patients_affected")
        if approximate
        else patients.cast("long").alias("patients_affected"),
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("approved_amount").cast(TOTAL).alias("total_approved"),
    )
    return agg.withColumn(
        "avg_claim_value", round_ratio(F.col("total_approved"), F.col("claim_count"), 2, scale=2, result_type="decimal(12,2)")
    ).orderBy(F.col("total_approved").desc_nulls_first())


def _readmission_aggs() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(F.col("is_readmission")).alias("readmissions"),
        F.sum("length_of_stay_days").alias("_los_sum"),
        F.count("length_of_stay_days").alias("_los_n"),
    ]


def _readmission_ratios(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "readmission_rate_pct",
        round_ratio(F.col("readmissions") * 100, F.col("total_encounters"), 1, result_type="decimal(4,1)"),
    ).withColumn(
        "avg_length_of_stay", round_ratio(F.col("_los_sum"), F.col("_los_n"), 1, result_type="decimal(10,1)")
    ).drop("_los_sum", "_los_n")


def readmission_rate_by_facility(fact_encounters: DataFrame) -> DataFrame:
    """Per facility: encounters, readmissions, readmission percent and mean stay."""
    agg = fact_encounters.groupBy("facility_id").agg(*_readmission_aggs())
    return _readmission_ratios(agg).orderBy(F.col("readmission_rate_pct").desc_nulls_first())


def readmission_trend(fact_encounters: DataFrame) -> DataFrame:
    """As the facility view, per facility and admission quarter."""
    agg = fact_encounters.groupBy("facility_id", quarter_start("admit_date").alias("quarter")).agg(*_readmission_aggs())
    return _readmission_ratios(agg)


def member_totals(fact_claims: DataFrame) -> DataFrame:
    """Approved total per member over all their claims."""
    return fact_claims.groupBy("patient_id").agg(F.sum("approved_amount").cast(TOTAL).alias("total_approved"))


def patient_cost_ranking(fact_claims: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Members ranked by approved cost with their cumulative share of spend (ties share both)."""
    members = dim_patient.filter("is_current").select("patient_id", "full_name", "age_band", "plan_type", "is_chronic")
    totals = member_totals(fact_claims).join(members, "patient_id")
    ranked = rank_descending(totals, "total_approved")
    return ranked.select(
        "patient_id",
        "full_name",
        "age_band",
        "plan_type",
        "is_chronic",
        "total_approved",
        "cost_rank",
        cumulative_pct("cum_value", "grand_total").alias("cumulative_cost_pct"),
    ).orderBy(F.col("total_approved").desc(), "patient_id")


def enrollment_mix(dim_patient: DataFrame) -> DataFrame:
    """Current members and chronic members per plan, age band and gender."""
    return (
        dim_patient.filter("is_current")
        .groupBy("plan_type", "age_band", "gender")
        .agg(F.count(F.lit(1)).alias("member_count"), F.count_if(F.col("is_chronic")).alias("chronic_member_count"))
    )


def denial_analysis(fact_claims: DataFrame) -> DataFrame:
    """Per month and provider: denied and total claims, denial percent and denied amount (null without denials)."""
    agg = fact_claims.groupBy(month_start("claim_date").alias("month"), "provider_id").agg(
        F.count_if(_denied()).alias("denied_claims"),
        F.count(F.lit(1)).alias("total_claims"),
        F.sum(F.when(_denied(), F.col("claim_amount"))).cast(TOTAL).alias("denied_amount"),
    )
    return agg.select(
        "month",
        "provider_id",
        "denied_claims",
        "total_claims",
        round_ratio(F.col("denied_claims") * 100, F.col("total_claims"), 1, result_type="decimal(4,1)").alias("denial_rate_pct"),
        "denied_amount",
    )


def approved_by_plan_month(fact_claims: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Approved cost, claims and claimants per month and the member's current plan."""
    per_member_month = fact_claims.groupBy(month_start("claim_date").alias("month"), "patient_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("approved_amount").alias("_s")
    )
    plans = dim_patient.filter("is_current").select("patient_id", "plan_type")
    return (
        per_member_month.join(plans, "patient_id")
        .groupBy("month", "plan_type")
        .agg(
            F.sum("_n").cast("long").alias("claim_count"),
            F.count(F.lit(1)).alias("members_with_claims"),
            F.sum("_s").cast(TOTAL).alias("total_approved"),
        )
    )


def top_denial_providers(fact_claims: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` providers with the largest denied amounts, ties by provider id."""
    agg = fact_claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(_denied()).alias("denied_claims"),
        F.coalesce(F.sum(F.when(_denied(), F.col("claim_amount"))), F.lit(0)).cast(TOTAL).alias("denied_amount"),
    )
    top = agg.orderBy(F.col("denied_amount").desc(), F.col("provider_id").asc_nulls_first()).limit(n)
    # At most n rows remain, so this unpartitioned window is small.
    order = Window.orderBy(F.col("denied_amount").desc(), F.col("provider_id").asc_nulls_first())
    return top.select(
        F.row_number().over(order).alias("rank"),
        "provider_id",
        "total_claims",
        "denied_claims",
        "denied_amount",
        (F.col("denied_claims").cast("double") / F.col("total_claims").cast("double")).alias("denial_rate"),
    )


def top_condition_cost_share(fact_claims: DataFrame, top: int = 5) -> DataFrame:
    """Per quarter, the share of approved spend from the ``top`` costliest diagnosis groups."""
    groups = fact_claims.groupBy(quarter_start("claim_date").alias("quarter"), diagnosis_group().alias("g")).agg(
        F.sum("approved_amount").alias("_s")
    )
    order = Window.partitionBy("quarter").orderBy(F.col("_s").desc_nulls_last(), F.col("g").asc_nulls_first())
    ranked = groups.withColumn("_r", F.row_number().over(order))
    agg = ranked.groupBy("quarter").agg(
        F.coalesce(F.sum(F.when(F.col("_r") <= top, F.col("_s"))), F.lit(0)).cast(TOTAL).alias("top5_approved"),
        F.sum("_s").cast(TOTAL).alias("quarter_approved"),
    )
    return agg.withColumn(
        "top5_share",
        F.when(F.col("quarter_approved") != 0, F.col("top5_approved").cast("double") / F.col("quarter_approved").cast("double")),
    )


def orphan_claims(fact_claims: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Gold claims whose member is not in the member dimension."""
    return fact_claims.join(dim_patient.select("patient_id"), "patient_id", "left_anti").select(
        "claim_id", "patient_id", "claim_date", "approved_amount"
    )


def claim_lag_triangle(fact_claims: DataFrame, first_arrival: DataFrame) -> DataFrame:
    """Claims by incurred month and reporting lag, with cumulative completion.

    ``first_arrival`` holds, per claim_id, the batch date of its first valid
    row. The lag is whole calendar months from the claim's month to that
    batch's month. Per incurred month: claims first reported at each lag, their
    approved amount, the cumulative count up to that lag and its share of the
    month's claims. Each month has at most a few dozen lags, so the cumulative
    window per month is small.
    """
    incurred = month_start("claim_date")
    lag = (
        (F.year("first_batch") - F.year("claim_date")) * 12 + (F.month("first_batch") - F.month("claim_date"))
    ).cast("int")
    cells = (
        fact_claims.join(first_arrival, "claim_id")
        .groupBy(incurred.alias("incurred_month"), lag.alias("lag_months"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("approved_amount").cast(TOTAL).alias("approved_amount"))
    )
    upto = Window.partitionBy("incurred_month").orderBy("lag_months").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    month = Window.partitionBy("incurred_month")
    out = cells.withColumn("cumulative_claims", F.sum("claims").over(upto)).withColumn("_month_claims", F.sum("claims").over(month))
    return out.select(
        "incurred_month",
        "lag_months",
        "claims",
        "approved_amount",
        "cumulative_claims",
        round_ratio(F.col("cumulative_claims") * 100, F.col("_month_claims"), 1, result_type="decimal(4,1)").alias("completion_pct"),
    )


def top_member_cost_share_by_period(
    fact_claims: DataFrame, dim_patient: DataFrame, period: str = "quarter", percents: tuple[int, ...] = (5, 10)
) -> DataFrame:
    """Per period, the share of approved spend from that period's costliest p percent of members.

    Members are ranked within each period by their approved total in it (ties
    share a rank); the top members are those ranked within ceil(p × n / 100),
    n being the period's members with claims. Unknown members drop out, as in
    the overall ranking.
    """
    start = quarter_start("claim_date") if period == "quarter" else month_start("claim_date")
    members = dim_patient.filter("is_current").select("patient_id")
    totals = (
        fact_claims.groupBy(start.alias(period), "patient_id")
        .agg(F.sum("approved_amount").cast(TOTAL).alias("total_approved"))
        .join(members, "patient_id")
    )
    ranked = rank_descending(totals, "total_approved", by=[period])
    sizes = ranked.groupBy(period).agg(F.count(F.lit(1)).alias("_n"), F.sum("total_approved").alias("_all"))
    cuts = F.explode(F.array(*[F.struct(F.lit(p).alias("_pct")) for p in percents])).alias("_c")
    grid = sizes.select("*", cuts).select(period, "_n", "_all", F.col("_c._pct").alias("_pct"))
    grid = grid.withColumn("_k", F.floor((F.col("_pct") * F.col("_n") + 99) / 100))
    joined = ranked.join(grid, period).filter(F.col("cost_rank") <= F.col("_k"))
    agg = joined.groupBy(period, "_pct", "_all").agg(
        F.count(F.lit(1)).alias("top_members"), F.sum("total_approved").cast(TOTAL).alias("top_amount")
    )
    return agg.select(
        period,
        (F.col("_pct") / 100).cast("double").alias("p"),
        "top_members",
        "top_amount",
        F.when(F.col("_all") != 0, F.col("top_amount").cast("double") / F.col("_all").cast("double")).alias("cost_share"),
    )
