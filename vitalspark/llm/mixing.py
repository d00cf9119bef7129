"""Mix sources to target sizes by entropy balancing.

Each document gets a rate: how many copies of it the mix takes on average. Among all rates that give
every source its target of words, those nearest to one copy each (in relative entropy) have the form
exp(b * size), with ``b`` per source and no rate above the most copies allowed: a source that must grow
repeats its long documents first, one that must shrink drops them first. ``b`` is where a convex function is
least, found by Newton steps whose sums Spark computes over all documents.
Rates are then rounded to whole copies from the longest documents down; what rounding leaves of a target
is made up by all the shorter documents of its source.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.common import WORD_PATTERN, stored

MOST_COPIES = 3
MOST_STEPS = 60
CLOSE_ENOUGH = 1e-4  # of a target; rounding to whole copies makes up for the rest
DRAW_BITS, BIN_BITS = 40, 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def targets(sources: DataFrame) -> DataFrame:
    """``sources`` (``source, source_size``) with each one's ``target``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, and so on, and share the sum of all sizes.
    A target stops at ``MOST_COPIES`` times its source's size, and the excess goes to the others by
    weight: each target is the lesser of that size and a common level times the weight. The level is the
    highest that results when the first few sources, by size per weight, stop. The windows see one row
    for each source.
    """
    code_points = F.encode("source", "utf-8")
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), code_points))
    weighed = sources.withColumn("weight", (place - 1) % 3 + 1)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), code_points)
    stopped = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    to_share = F.sum("source_size").over(Window.partitionBy()) - MOST_COPIES * stopped
    level = to_share / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    highest = F.max("level").over(Window.partitionBy())
    most = (F.col("source_size") * MOST_COPIES).cast("double")
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least(most, highest * F.col("weight")).alias("target")
    )


def _with(rows: DataFrame, per_source: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the columns of a table that has one row for each source, or for each source and ``keys``."""
    names = ["source", *keys]
    right = per_source.withColumnsRenamed({k: f"_{k}" for k in names})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in names]
    return rows.join(right, same, "left").drop(*[f"_{k}" for k in names])


def _rate(b: Column, x: Column) -> Column:
    return F.exp(F.least(b * x, F.lit(math.log(MOST_COPIES))))


def _balance(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """``goals`` with ``mean`` size and the solution ``b`` per source, from documents counted by source and size.

    Newton steps are kept between the highest ``b`` known to take too few words and the lowest that takes too many.
    """
    start = sizes.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    begin = {"b": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")), "missed": F.lit(1.0)}
    state = stored(_with(goals, start).withColumns(begin), "mix-state")
    b, x = F.col("b"), F.col("size") / F.col("mean")
    for _ in range(MOST_STEPS):
        words = F.col("n") * F.col("size") * _rate(b, x)
        sums = _with(sizes, state.select("source", "mean", "b")).groupBy("source").agg(
            F.sum(words).alias("words"), F.sum(F.when(b * x < math.log(MOST_COPIES), words * x).otherwise(0.0)).alias("slope")
        )
        missing = F.coalesce(F.col("target") - F.col("words"), F.lit(0.0))
        low, high = F.when(missing > 0, b).otherwise(F.col("low")), F.when(missing < 0, b).otherwise(F.col("high"))
        step = F.coalesce(F.try_divide(missing, "slope"), F.signum(missing) * float("inf"))
        farthest = 1 + F.abs(b)  # the first steps of a steep sum would go too far
        newton = b + F.greatest(F.least(step, farthest), -farthest)
        inside = (newton > low) & (newton < high)
        moved = F.when(missing == 0, b).when(inside, newton).otherwise((low + high) / 2)
        missed = F.coalesce(F.abs(F.try_divide(missing, "target")), F.lit(0.0))
        state = stored(_with(state, sums).withColumns({"b": moved, "low": low, "high": high, "missed": missed}).select(*state.columns), "mix-state")
        if (state.agg(F.max("missed")).first()[0] or 0) < CLOSE_ENOUGH:
            break
    return state.drop("low", "high", "missed")


def _dealt(sizes: pd.DataFrame) -> pd.DataFrame:
    """Copies for the documents of one source, counted by size: ``whole`` for each, and one more for ``extra`` of them.

    From the largest size down, each size takes the number of copies that leaves the smaller ones nearest to
    their own rates, within what they can still take.
    """
    sizes = sizes.sort_values("size", ascending=False)
    words = sizes["size"] * sizes["n"]
    left, below, ahead = float(sizes["target"].iloc[0]), int(words.sum()), float((words * sizes["rate"]).sum())
    copies = []
    for size, n, rate in zip(sizes["size"].tolist(), sizes["n"].tolist(), sizes["rate"].tolist()):
        below, ahead = below - size * n, ahead - size * n * rate
        least, most = math.ceil((left - MOST_COPIES * below) / size - 1e-6), math.floor(left / size + 1e-6)
        if least > most:  # the smaller documents can't make up for either number
            k = most if left - most * size - MOST_COPIES * below <= least * size - left else least
        else:
            k = min(max(round((left - ahead) / size), least), most)
        copies.append(min(max(k, 0), MOST_COPIES * n))
        left -= copies[-1] * size
    total = pd.Series(copies, index=sizes.index, dtype="int64")
    return sizes[["source", "size"]].assign(whole=total // sizes["n"], extra=total % sizes["n"])


def _limits(drawn: DataFrame, dealt: DataFrame) -> DataFrame:
    """``dealt`` with the ``limit``: documents whose ``draw`` is not above it are the ``extra`` ones of their source and size.

    Draws are counted in bins first, so that only the documents of the limit's own bin are put in order.
    """
    drawn = drawn.where("size > 0").withColumn("bin", F.shiftright("draw", DRAW_BITS - BIN_BITS))
    bins = drawn.groupBy("source", "size", "bin").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("bin")) - F.col("n")
    edges = _with(bins.withColumn("before", before), dealt.select("source", "size", "extra"), "size").where("before < extra AND extra <= before + n")
    edges = edges.select("source", "size", "bin", (F.col("extra") - F.col("before")).alias("place"))
    nth = F.row_number().over(Window.partitionBy("source", "size").orderBy("draw"))
    found = _with(drawn, edges, "size", "bin").where("place IS NOT NULL").withColumn("nth", nth).where("nth = place")
    return _with(dealt, found.select("source", "size", F.col("draw").alias("limit")), "size")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words of all its copies).

    Existing columns of these names are replaced. Null and empty texts have size 0 and one copy. No
    document gets more than ``MOST_COPIES`` copies. The choice depends on ids and texts alone, so reruns
    agree. Null sources form one source. Rows that are repeated whole are treated alike.
    """
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text)), F.lit(1 << DRAW_BITS))
    rows = docs.withColumns({"_from": F.col(source).cast("string"), "_draw": draw, "size": word_count(F.col(text))})
    drawn = stored(rows.select(F.col("_from").alias("source"), "size", F.col("_draw").alias("draw")), "mix-docs")
    sizes = stored(drawn.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    goals = stored(targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    rated = _with(sizes, _balance(sizes, goals)).withColumn("rate", _rate(F.col("b"), F.col("size") / F.col("mean")))
    dealt = rated.select("source", "size", "n", "target", "rate").groupBy("source").applyInPandas(_dealt, "source string, size bigint, whole bigint, extra bigint")
    plan = stored(_limits(drawn, stored(dealt, "mix-dealt")), "mix-plan")
    goals, plan = (t.select(*[F.col(c).alias(f"_{n}_{c}") for c in t.columns]) for n, t in (("goal", goals), ("plan", plan)))
    found = rows.join(goals, F.col("_from").eqNullSafe(F.col("_goal_source")), "left").join(
        plan, F.col("_from").eqNullSafe(F.col("_plan_source")) & (F.col("size") == F.col("_plan_size")), "left"
    )
    copies = F.coalesce(F.col("_plan_whole") + F.when(F.col("_draw") <= F.col("_plan_limit"), 1).otherwise(0), F.lit(1))
    found = found.withColumns({"source_size": F.col("_goal_source_size"), "target": F.col("_goal_target"), "copies": copies.cast("int")})
    found = found.withColumn("taken", F.col("copies") * F.col("size"))
    return found.select(*dict.fromkeys([*docs.columns, "size", "source_size", "target", "copies", "taken"]))
