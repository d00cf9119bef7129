"""Reports that follow members, stays and records through time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators import analytics
from ..operators.timeline import first_where, last_where, timelines
from ..schemas import FEEDS, FeedSpec
from ..session import new_folder
from .pipeline_tables import Tables, work_table
from .warehouse import Warehouse

READMISSION_DAYS = 30
MEMBER_VALUES = ("plan_type", "zip_code", "chronic_conditions")


def claims_with_member_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim in Gold with its member's attributes at the end of the claim date; null if the member wasn't known by then."""
    wh = Warehouse.from_folder(spark, folder)
    return with_member_version(wh.fact_claims, wh.patient_history)


def with_member_version(claims: DataFrame, history: DataFrame) -> DataFrame:
    """``claims`` with the version that was the newest when their ``claim_date`` ended, in UTC. Later versions never stand in."""
    versions = timelines(history, "patient_id", ["effective_from"], MEMBER_VALUES)
    day_end = F.timestamp_seconds((F.unix_date("claim_date").cast("long") + 1) * 86400)
    version = last_where(F.col("timeline"), lambda v: v["effective_from"] < F.col("_day_end"))
    found = claims.select("claim_id", "patient_id", "claim_date", "approved_amount", day_end.alias("_day_end")).join(versions, "patient_id", "left")
    found = found.withColumn("_version", version)
    return found.select("claim_id", "patient_id", "claim_date", "approved_amount", *[F.col(f"_version.{c}").alias(c) for c in (*MEMBER_VALUES, "effective_from")])


def thirty_day_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient stays per facility, and how many soon followed another one, beside the flags that senders set."""
    return readmissions(Warehouse.from_folder(spark, folder).fact_encounters)


def readmissions(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per facility, its inpatient stays and those that begin at most ``days`` after an earlier stay of the patient ended.

    An earlier stay was admitted on an earlier day, at any facility, and discharged by this one's admission.
    Stays are counted by patient and day first, so a patient has few rows in the window, however many stays.
    """
    stays = encounters.filter(F.upper("encounter_type") == "INPATIENT")
    admitted = stays.groupBy("patient_id", F.col("admit_date").alias("day"), "facility_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("is_readmission").alias("flagged")
    )
    # A stay of one day counts only from the next day on, because stays of the same day don't lead to each other.
    ended = stays.filter("discharge_date IS NOT NULL").groupBy("patient_id", F.col("discharge_date").alias("day")).agg(
        F.lit(True).alias("ended"), F.bool_or(F.col("admit_date") < F.col("discharge_date")).alias("began_before")
    )
    by_day = Window.partitionBy("patient_id").orderBy("_day")
    events = admitted.unionByName(ended, allowMissingColumns=True).withColumn("_day", F.unix_date("day"))
    earlier = F.coalesce(F.bool_or("ended").over(by_day.rangeBetween(-days, -1)), F.lit(False))
    same_day = F.coalesce(F.bool_or("began_before").over(by_day.rangeBetween(0, 0)), F.lit(False))
    counted = events.withColumn("follows", earlier | same_day).filter("stays IS NOT NULL")

    def total(column: str, follows: bool = False) -> Column:
        return F.coalesce(F.sum(F.when(F.col("follows"), F.col(column)) if follows else F.col(column)), F.lit(0))

    found = counted.groupBy("facility_id").agg(
        total("stays").alias("inpatient_stays"), total("stays", True).alias("readmissions_30d"),
        total("flagged").alias("flagged_readmissions"), total("flagged", True).alias("flagged_and_derived"),
    )
    return found.withColumn("readmission_rate", F.col("readmissions_30d").cast("double") / F.col("inpatient_stays"))


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record with the batch that later brought a valid one of the same key; null while it is open."""
    feeds, tables = Warehouse.from_folder(spark, folder).feeds, Tables(new_folder(spark, "warehouse"))
    parts = [resolved_records(feeds[name], spec, tables) for name, spec in FEEDS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resolved_records(feed: DataFrame, spec: FeedSpec, tables: Tables) -> DataFrame:
    """The rejected rows of one feed with the ``resolved_batch`` of the first valid row of their key that arrived after them.

    The whole feed is checked once, for its rejected rows. These are stored, so that only lines of their keys are
    checked again, for valid rows. Of a key's valid rows in one batch only the last to arrive matters. Records
    without a key are never joined.
    """
    place = ["batch_date", "source_file", "line_no"]

    def checked(lines: DataFrame) -> DataFrame:
        return Warehouse(lines.sparkSession, {spec.entities: lines}).validated(spec.entities)

    rejected = checked(feed).filter(~F.col("is_valid")).select(F.lit(spec.entity).alias("entity"), *place, F.col(f"raw_{spec.key}").alias("record_key"))
    rejected = work_table(tables, rejected, f"rejected-{spec.entities}")
    keyed = rejected.filter("record_key IS NOT NULL")
    # Equal lines have equal keys, so every Bronze row of these keys can be told from their lines alone.
    lines = feed.join(keyed.select(F.col("record_key").alias(spec.key)).distinct(), spec.key, "left_semi")
    valid = checked(work_table(tables, lines, f"lines-{spec.entities}")).filter("is_valid").withColumnRenamed(spec.key, "record_key")
    last = valid.groupBy("record_key", "batch_date").agg(F.max(F.struct("source_file", "line_no")).alias("last")).select("record_key", "batch_date", "last.*")
    later = first_where(F.col("timeline"), lambda v: v > F.struct(*place))
    resolved = keyed.join(timelines(last, "record_key", place), "record_key", "left").withColumn("resolved_batch", later["batch_date"])
    names = ["entity", "source_file", "line_no", "batch_date", "record_key", "resolved_batch"]
    return resolved.select(*names).unionByName(rejected.filter("record_key IS NULL").withColumn("resolved_batch", F.lit(None).cast("date")).select(*names))


def member_month_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Members enrolled in every month up to the newest patient batch, and approved cost per enrolled member."""
    wh = Warehouse.from_folder(spark, folder)
    return enrollment_by_month(wh.patient_history, F.lit(wh.patient_as_of).cast("date"), analytics.monthly_cost_trend(wh.claim_costs()))


def enrollment_by_month(history: DataFrame, last_day: Column, costs: DataFrame) -> DataFrame:
    """``new_members``, ``enrolled_members`` and cost of every month from the first plan start to the month of ``last_day``.

    A member starts with the earliest plan start of all versions, and enrolment never ends. The running total
    sees one row for each month.
    """
    starts = history.groupBy("patient_id").agg(F.min("plan_start_date").alias("start"))
    new = starts.groupBy(month_start("start").alias("month")).agg(F.count(F.lit(1)).alias("new_members"))
    first = new.agg(F.min("month").alias("first")).filter(F.col("first") <= last_day)
    months = first.select(F.explode(F.sequence("first", month_start(last_day), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    approved = costs.select("month", F.col("total_approved").cast("decimal(22,2)").alias("total_approved"))
    found = months.join(new, "month", "left").join(approved, "month", "left").fillna(0, ["new_members"])
    found = found.withColumn("total_approved", F.coalesce("total_approved", F.lit(0).cast("decimal(22,2)")))
    enrolled = F.sum("new_members").over(Window.orderBy("month"))
    return found.select(
        "month", enrolled.alias("enrolled_members"), "new_members", "total_approved", (F.col("total_approved").cast("double") / enrolled).alias("pmpm_enrolled")
    )


def claim_provider_month_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's share of a month's claims, beside the largest share of any provider in that month."""
    return provider_shares(Warehouse.from_folder(spark, folder).fact_claims)


def provider_shares(claims: DataFrame) -> DataFrame:
    """``claim_count`` and ``claim_share`` per month and provider, and the month's ``hottest_share``."""
    counts = claims.groupBy(month_start("claim_date").alias("month"), "provider_id").agg(F.count(F.lit(1)).alias("claim_count"))
    months = counts.groupBy("month").agg(F.sum("claim_count").alias("total"), F.max("claim_count").alias("most"))
    total = F.col("total").cast("double")
    return counts.join(months, "month").select("month", "provider_id", "claim_count", (F.col("claim_count") / total).alias("claim_share"), (F.col("most") / total).alias("hottest_share"))
