"""Global rank and cumulative share, computed without a single-partition window.

A rank over all members needs a total order, which a plain window would put in
one task. Instead the distinct values are cut into value buckets at
approximate quantiles; each bucket is ranked on its own, and the counts and
sums of all costlier buckets (one row per bucket, so a bounded table) are added
back. Ties always share a bucket, because the bucket is a function of the
value, so the result is exact whatever the cut points are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import round_ratio
from ..session import warehouse_root

DEFAULT_BUCKETS = 64


def rank_descending(df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS, by: Sequence[str] = ()) -> DataFrame:
    """Add ``cost_rank`` (1 + rows with a larger value), ``cum_value`` (sum of values at least this one) and ``grand_total``.

    With ``by``, ranks, cumulative sums and totals are computed within each
    group. Rows with a null value are ranked after all others. The input is
    checkpointed once (to the session's checkpoint folder), because it feeds
    both the quantile sample and the final join.
    """
    by = list(by)
    warehouse_root(df.sparkSession)
    df = df.checkpoint()
    values = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    as_double = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(values.select(as_double.alias("v")).approxQuantile("v", probs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    # bucket 0 holds the largest values: count the cut points above the value.
    if cuts:
        bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c > as_double))
    else:
        bucket = F.lit(0)
    bucket = F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(bucket)
    tagged = values.withColumn("_b", bucket)

    # One row per group and bucket: how many rows and how much value lie in
    # costlier buckets of the same group. At most len(cuts) + 2 rows per group,
    # so these windows are small even when they are unpartitioned.
    per_bucket = tagged.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"), F.sum("_s").alias("_bs"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_s_before"),
        F.sum("_bs").over(Window.partitionBy(*by)).alias("grand_total"),
    )
    if not by:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*by, "_b").orderBy(F.col(value).desc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked_values = (
        tagged.withColumn("_cum_n", F.sum("_n").over(within))
        .withColumn("_cum_s", F.sum("_s").over(within))
        .join(offsets, [*by, "_b"])
        .select(
            *[F.col(c).alias(f"_by_{c}") for c in by],
            F.col(value).alias("_v"),
            (F.col("_n_before") + F.col("_cum_n") - F.col("_n") + 1).cast("int").alias("cost_rank"),
            (F.col("_s_before") + F.col("_cum_s")).alias("cum_value"),
            "grand_total",
        )
    )
    cond = F.col(value).eqNullSafe(F.col("_v"))
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return df.join(ranked_values, cond, "inner").drop("_v", *[f"_by_{c}" for c in by])


def cumulative_pct(cum: str, total: str) -> F.Column:
    """100 × cum / total rounded half away from zero to 1 place; null when total is 0."""
    return round_ratio(F.col(cum) * 100, F.col(total), 1, scale=2, result_type="decimal(4,1)")
