"""The batch job: landing rows to Bronze, validation and Silver merges, the gate, then Gold.

Tables live under one warehouse folder. Bronze and the audit logs are append-only Parquet (Bronze partitioned
by ``batch_date``). Silver tables and the Gold facts are kept by key (``sources.buckets``): a run replaces only
the buckets of the keys that it brings.

Each batch has its own run. A job may cover one batch (the daily case) or many (a backfill): every step is then
one set-based Spark job over all of them, and tables and logs end as if the runs had followed each other. Valid
rows of every batch reach Silver. A run with a batch above the rejection threshold fails before Gold; what it
brought reaches Gold with the next run that passes. Gold facts are added and overwritten, never deleted.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import batch_run_time
from ..operators import gold
from ..operators.bronze import bronze_rows_by_batch, bronze_rows_with_extras, envelope, expand_payload, new_hashes, new_rows, row_hash, rows_of_hashes, with_extras_hash
from ..operators.contracts import CONTRACTS, encounter_preclean
from ..operators.dedup import keep_last
from ..operators.merge import ARRIVAL, upsert, versions_at
from ..operators.validation import validate
from ..schemas import BRONZE_SCHEMA, ENCOUNTERS, FEEDS, FeedSpec
from ..sources.buckets import merge_buckets, read_buckets, replace_rows
from ..sources.landing import good_lines, landing_manifest, qualified_root, relative_to, scan_landing_csv
from ..sources.tables import read_latest, write_version
from .members import apply_observations
from .pipeline_tables import Tables, keyed_work_table, remove_work, work_table
from .run_log import RunLog, batches_waiting_for_gold, frame
from .warehouse import patient_observations

GATE_THRESHOLD = 0.10
CHUNK_ROWS = 50_000
FILE_ROWS = 1_000_000  # lines of a batch that one task loads into Bronze
GATE_SCHEMA = "run_id string, batch_date date, entity string, rows_in bigint, rows_rejected bigint, passed boolean"

def _folders(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def read_bronze(spark: SparkSession, tables: Tables, spec: FeedSpec, batch_dates: Sequence[dt.date] | None = None) -> DataFrame | None:
    """The Bronze table of a feed, pruned to ``batch_dates`` when given."""
    path = tables.bronze(spec)
    # A load without rows leaves a folder without batches, which is no table yet.
    folders = _folders(spark, f"{path}/batch_date=*")
    if not folders:
        return None
    reader = spark.read.schema(BRONZE_SCHEMA)
    if batch_dates is None:
        return reader.parquet(path)
    # Only the batches' own folders are listed, so a small load doesn't pay for the files of all earlier ones.
    names = {f"batch_date={b}" for b in batch_dates}
    own = [f for f in folders if f.rsplit("/", 1)[1] in names]
    return reader.option("basePath", path).parquet(*own) if own else reader.parquet(path).filter(F.lit(False))


def load_bronze(
    spark: SparkSession,
    feed: DataFrame,
    spec: FeedSpec,
    tables: Tables,
    run_id: str | Column,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the feed's new Bronze rows and return per-file read and inserted counts.

    Only (batch_date, row_hash) pairs not yet stored are appended, so loading a
    file or batch again inserts nothing. The existing table is read only for
    the batches being loaded (partition pruning on ``batch_date``).
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    # One row for each batch and file: bounded by the number of landing files.
    lines = feed.groupBy("batch_date", "source_file").agg(F.count_distinct("line_no").alias("rows_read"), F.count(F.lit(1)).alias("lines")).collect()
    sizes = Counter()
    for r in lines:
        sizes[r.batch_date] += r.lines

    def stored_rows(table: DataFrame | None) -> dict[str, int]:
        return {} if table is None else dict(map(tuple, table.groupBy("source_file").count().collect()))

    existing = read_bronze(spark, tables, spec, list(sizes))
    before = stored_rows(existing)
    if not before:
        fresh = bronze_rows_by_batch(feed, spec, _pieces(spark, sizes)).withColumn("row_hash", row_hash(spec))
    else:
        # Stored, so that a load with little new is seen to be small, and its lines are read without a shuffle.
        hashes = work_table(tables, new_hashes(feed, spec, existing), f"new-{spec.entities}")
        fresh = rows_of_hashes(feed, spec, hashes).hint("rebalance", "batch_date")
    append_bronze(envelope(fresh, spec, run_id, F.lit(ingested_at).cast("timestamp")), tables, spec)

    after = stored_rows(read_bronze(spark, tables, spec, list(sizes)))
    counts = [(r.batch_date, r.source_file, r.rows_read, after.get(r.source_file, 0) - before.get(r.source_file, 0)) for r in lines]
    return spark.createDataFrame(counts, "batch_date date, source_file string, rows_read bigint, rows_inserted bigint")


def _pieces(spark: SparkSession, sizes: dict[dt.date, int]) -> DataFrame:
    """Over how many tasks each batch is spread, by its number of lines."""
    return spark.createDataFrame([(b, -(-n // FILE_ROWS)) for b, n in sizes.items()], "batch_date date, pieces bigint")


def append_bronze(rows: DataFrame, tables: Tables, spec: FeedSpec) -> None:
    """Add rows to a feed's Bronze table. Hashes and text take half the space with zstd."""
    rows.write.mode("append").partitionBy("batch_date").option("compression", "zstd").parquet(tables.bronze(spec))


def quarantine_rows(validated: DataFrame, spec: FeedSpec, run_id: str | Column, at: dt.datetime) -> DataFrame:
    """Rejected rows with their normalised values as JSON (nulls kept) and the reasons."""
    raw = F.to_json(
        F.struct(*[F.col(f"raw_{c}").alias(c) for c in spec.columns], F.col("source_file")), {"ignoreNullFields": "false"}
    )
    return validated.filter(~F.col("is_valid")).select(
        F.lit(spec.entity).alias("entity"),
        "source_file",
        "line_no",
        raw.alias("raw_record"),
        "rejection_reason",
        F.lit(run_id).alias("run_id"),
        F.lit(at).cast("timestamp").alias("quarantined_at"),
        "batch_date",
    )


def validated_batches(spark: SparkSession, tables: Tables, spec: FeedSpec, batches: Sequence[dt.date]) -> DataFrame:
    """The stored Bronze rows of some batches, checked against their contract. Nothing stored gives no rows."""
    bronze = read_bronze(spark, tables, spec, batches)
    if bronze is None:
        bronze = spark.createDataFrame([], BRONZE_SCHEMA)
    rows = expand_payload(bronze, spec).drop("row_hash")
    if spec is ENCOUNTERS:
        rows = encounter_preclean(rows)
    return validate(rows, CONTRACTS[spec.entities])


def write_quarantine(rejected: DataFrame, tables: Tables, load: str) -> None:
    """Add one load's rejected rows to the quarantine table, whose folders can be read as one."""
    rejected.drop("batch_date").write.mode("errorifexists").parquet(f"{tables.audit('quarantine')}/load={load}-{uuid.uuid4().hex[:8]}")


@dataclass
class RunResult:
    """What a job did: one run for each batch, and the steps of all of them."""

    runs: list[dict]
    steps: list[dict]
    files: DataFrame | None = None

    @property
    def status(self) -> str:
        return "FAILED" if any(r["status"] == "FAILED" for r in self.runs) else "SUCCESS"

    @property
    def error(self) -> str | None:
        """The newest failed run's error."""
        return next((r["error_message"] for r in reversed(self.runs) if r["status"] == "FAILED"), None)


class BatchJob:
    """The daily runs of one or many batches, worked on together."""

    def __init__(self, spark: SparkSession, tables: Tables, gate: float = GATE_THRESHOLD, calendar_years=gold.CALENDAR_YEARS):
        self.spark = spark
        self.tables = tables
        self.gate = gate
        self.calendar_years = calendar_years

    def run(self, feeds: dict[str, DataFrame], batch_dates: Sequence[dt.date] | None = None) -> RunResult:
        """Load ``feeds`` (restricted to ``batch_dates``) through all layers, as one run for each batch."""
        if batch_dates is not None:
            feeds = {k: v.filter(F.col("batch_date").isin(list(batch_dates))) for k, v in feeds.items()}
        batches = {r[0] for name in FEEDS for r in feeds[name].select("batch_date").distinct().collect()}

        def extract(log: RunLog) -> None:
            for name, spec in FEEDS.items():
                log.step(f"extract_bronze_{name}", lambda: _per_batch(load_bronze(self.spark, feeds[name], spec, self.tables, log.run_id())))

        return self._run(sorted(batches), extract)

    def run_landing(self, root: str, expected: Sequence[str]) -> RunResult:
        """The daily runs from landing CSV files, whose paths name their batch.

        Every expected file is ingested all-or-nothing and logged. If any file of a batch is missing or
        failed, its extract step and run fail before validation; the good files' rows stay in Bronze, and a
        later run picks their batches up again.
        """
        batches = {dt.date.fromisoformat(m.group(1)) for p in expected if (m := re.search(_BATCH_PATTERN, p))}
        result = []

        def extract(log: RunLog) -> None:
            logged = []
            for name in FEEDS:
                own = [p for p in expected if _entity(p) == name]
                log.step(f"extract_bronze_{name}", lambda: _per_batch(logged.append(ingest_landing(self.spark, root, own, self.tables, log.run_id())) or logged[-1]))
            unknown = [p for p in expected if _entity(p) is None]
            if unknown:
                logged.append(ingest_landing(self.spark, root, unknown, self.tables, log.run_id()))
                for r in logged[-1].collect():
                    log.fail(r.batch_date, f"{r.source_file}: {r.error_message}") if r.batch_date in log.runs else None
            for s in log.steps:
                if s["status"] == "FAILED":
                    log.fail(s["batch_date"], s["error_message"])
            result.extend(logged)

        found = self._run(sorted(batches), extract)
        found.files = reduce(DataFrame.unionByName, result) if result else None
        return found

    def load_landing(self, root: str, expected: Sequence[str], batch_date: dt.date) -> RunResult:
        """One run that only loads landing files into Bronze, whatever batches they are of. It fails if any file does."""
        log = RunLog(self.spark, self.tables, [batch_date])
        files = ingest_landing(self.spark, root, expected, self.tables, log.runs[batch_date]["run_id"])
        bad = files.filter(F.col("status") != "SUCCESS").count()
        log.close(f"{bad} landing files not loaded; the file log names them" if bad else None)
        return RunResult(list(log.runs.values()), log.steps, files)

    def _run(self, batches: list[dt.date], extract: Callable[[RunLog], None]) -> RunResult:
        log, earlier = RunLog(self.spark, self.tables, batches), len(self.tables.work)
        try:
            extract(log)
            self._silver_and_gold(log)
        except Exception as exc:  # recorded in the run log, then raised
            log.close(f"{type(exc).__name__}: {exc}")
            raise
        finally:
            remove_work(self.spark, self.tables, earlier)
        log.close()
        return RunResult([log.runs[b] for b in batches], log.steps)

    def _silver_and_gold(self, log: RunLog) -> None:
        """Validate, quarantine and merge the batches into Silver, apply the gate to each run, then refresh Gold."""
        spark, tables = self.spark, self.tables
        batches = log.going()
        if not batches:
            return
        waiting = batches_waiting_for_gold(spark, tables)
        # Versions stay in storage, so these can still be read when Silver has moved on.
        before = {name: read_buckets(spark, tables.silver(name)) for name in FEEDS}
        judged, merged, going = [], {}, set(batches)
        for name, spec in FEEDS.items():

            def merge() -> DataFrame:
                checked = validated_batches(spark, tables, spec, batches)
                # The raw text is needed for quarantine only.
                raw = {f"raw_{c}": F.when(~F.col("is_valid"), F.col(f"raw_{c}")) for c in spec.columns}
                # Kept by key, so that neither Silver nor Gold has to shuffle the rows.
                lines = sum(s["rows_in"] for s in log.steps if s["step_name"] == f"extract_bronze_{name}" and s["batch_date"] in going)
                checked = keyed_work_table(tables, checked.withColumns(raw), f"validated-{name}", spec.key, lines)
                write_quarantine(quarantine_rows(checked, spec, log.run_id(), dt.datetime.now(dt.timezone.utc)), tables, f"{log.job}-{name}")
                merged[name], out = self._merge_silver(name, checked.filter("is_valid"))
                counts = checked.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(~F.col("is_valid")).alias("rows_rejected"))
                return counts.join(out.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows_out")), "batch_date", "left")

            judged += [dict(s, entity=name) for s in log.step(f"silver_{name}", merge)]

        for s in judged:
            s["passed"] = s["rows_rejected"] / max(s["rows_in"], 1) <= self.gate
            if not s["passed"]:
                share = 100 * s["rows_rejected"] / s["rows_in"]
                log.fail(s["batch_date"], f"quality gate failed: {share:.1f}% of {s['rows_in']} {s['entity']} rows rejected")
        frame(spark, [s for s in judged if s["rows_in"]], GATE_SCHEMA).write.mode("append").parquet(tables.audit("quality_gate"))
        self._refresh_gold(log, batches, waiting, before, merged)

    def _merge_silver(self, name: str, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge one feed's valid rows into Silver. Returns the rows merged and those that count as the step's output."""
        if name == "patients":
            opened = apply_observations(self.tables, patient_observations(valid), gathered=True)
            opened = opened.select("patient_id", F.date_from_unix_date((F.unix_seconds("effective_from") / 86400).cast("int")).alias("batch_date"))
            return opened, opened
        spec = FEEDS[name]
        rows = valid.select(*ARRIVAL, *spec.columns)
        if spec is ENCOUNTERS:
            rows = rows.withColumn("length_of_stay_days", F.datediff("discharge_date", "admit_date"))
        merge_buckets(self.tables.silver(name), spec.key, rows, lambda stored, new: upsert(stored, new, spec.key))
        return rows, rows.select(spec.key, "batch_date").distinct()

    def silver_table(self, name: str) -> DataFrame | None:
        df = read_buckets(self.spark, self.tables.silver(name))
        if df is None or name == "patients":
            return df
        return df.withColumn("updated_at", batch_run_time("batch_date")).drop(*ARRIVAL)

    def gold_table(self, name: str) -> DataFrame | None:
        """A Gold table: facts are kept by key, dimensions as whole versions."""
        read = read_buckets if name.startswith("fact_") else read_latest
        return read(self.spark, self.tables.gold(name))

    def _refresh_gold(self, log: RunLog, batches: list[dt.date], waiting: list[dt.date], before: dict, merged: dict[str, DataFrame]) -> None:
        """Refresh Gold as each passing run would, in turn, from all that Silver held by then.

        What a failed run brought reaches Gold with the next passing run; what came after the last one waits.
        """
        passing = log.going()
        if not passing:
            return
        spark, tables = self.spark, self.tables
        refreshes = [(b, passing[k]) for b in batches if (k := bisect_left(passing, b)) < len(passing)]
        # One row for each batch of the job.
        refreshes = F.broadcast(spark.createDataFrame(refreshes, "batch_date date, refresh date"))
        calendar = gold.dim_date(spark, *self.calendar_years)

        def built(name: str, build: Callable[[], DataFrame]) -> None:
            log.step(f"gold_{name}", lambda: build().withColumnRenamed("refresh", "batch_date").withColumn("rows_rejected", F.lit(0)))

        def dim_date() -> DataFrame:
            stored = self.gold_table("dim_date")
            days = (write_version(calendar, tables.gold("dim_date")) if stored is None else stored).count()
            return spark.createDataFrame([(b, days, days) for b in passing], "refresh date, rows_in bigint, rows_out bigint")

        def dim_patient() -> DataFrame:
            history, last = read_buckets(spark, tables.silver("patients")), F.lit(passing[-1])
            if history is not None:
                write_version(gold.dim_patient(versions_at(history, batch_run_time(last)), last), tables.gold("dim_patient"))
            changed = merged["patients"].join(refreshes, "batch_date").groupBy("refresh").agg(F.count_distinct("patient_id").alias("rows_in"))
            return changed.withColumn("rows_out", F.col("rows_in"))

        def facts(entities: str, day: str, build: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
            spec = FEEDS[entities]
            new = merged[entities].join(refreshes, "batch_date").select("refresh", *merged[entities].columns)
            stored = before[entities]
            if stored is not None:
                # What earlier failed runs brought, and rows that may be newer than those of a late batch.
                known = stored.join(new.select(spec.key).distinct(), spec.key, "left_semi").unionByName(stored.filter(F.col("batch_date").isin(waiting)))
                # One shuffle by key serves all that follows.
                new = new.unionByName(known.withColumn("refresh", F.lit(passing[0])).select(*new.columns)).repartition(spec.key)
            dated = F.year(day).between(*self.calendar_years)
            newest = build(keep_last(states_at_refreshes(new, spec.key).filter(dated), [spec.key], ["refresh"]), calendar)
            if stored is not None:
                newest = work_table(tables, newest, f"facts-{entities}")
            merge_buckets(tables.gold(f"fact_{entities}"), spec.key, newest, replace_rows(spec.key))
            # Counted from the few columns that this takes, which costs less than to store all states.
            states = states_at_refreshes(new.select("refresh", spec.key, *ARRIVAL, day), spec.key)
            return states.groupBy("refresh").agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(dated).alias("rows_out"))

        built("dim_date", dim_date)
        built("dim_patient", dim_patient)
        built("fact_claims", lambda: facts("claims", "claim_date", gold.fact_claims))
        built("fact_encounters", lambda: facts("encounters", "admit_date", gold.fact_encounters))


def states_at_refreshes(rows: DataFrame, key: str) -> DataFrame:
    """Per key and ``refresh`` that brought rows of it, the latest arrival until then.

    A key has at most one row for each refresh in the window, however many rows it had. Rows that lie together by
    key are not shuffled.
    """
    values = [c for c in rows.columns if c not in (key, "refresh", *ARRIVAL)]
    last = rows.groupBy(key, "refresh").agg(F.max(F.struct(*ARRIVAL, *values)).alias("last"))
    so_far = F.max("last").over(Window.partitionBy(key).orderBy("refresh"))
    return last.withColumn("last", so_far).select(key, "refresh", "last.*")


def _per_batch(files: DataFrame) -> DataFrame:
    """An extract step's counts per batch from those per file; a file that was not loaded fails its batch's step."""
    errors = F.lit(None).cast("string")
    if "error_message" in files.columns:
        errors = F.min(F.when(F.col("status") != "SUCCESS", F.concat("source_file", F.lit(": "), "error_message")))
    return files.groupBy("batch_date").agg(
        F.sum("rows_read").alias("rows_in"), F.sum("rows_inserted").alias("rows_out"), F.lit(0).alias("rows_rejected"), errors.alias("error_message")
    )


MOST_UNKNOWN_COLUMNS = 32


def load_any_header(spark: SparkSession, root: str, paths: Sequence[str], spec: FeedSpec, tables: Tables, run_id: str) -> DataFrame:
    """Load landing files whose senders reorder, add or drop columns into Bronze, and quarantine what breaks the contract.

    Lines are bound by header name. Unknown columns never matter to the contract and stay in Bronze. A missing
    column counts as null, so a file without a required one has only invalid lines. Files that were loaded
    before add nothing. Returns the files' Bronze rows: null-normalised text, ``extra_columns`` and ``is_valid``.
    """
    base = qualified_root(spark, root)
    lines = good_lines(scan_landing_csv(spark, [f"{base}/{p}" for p in paths], spec.columns, MOST_UNKNOWN_COLUMNS))
    lines = lines.withColumn("source_file", relative_to(F.col("file_path"), base))
    lines = lines.withColumn("batch_date", F.to_date(F.regexp_extract("source_file", _BATCH_PATTERN, 1)))
    sizes = dict(map(tuple, lines.groupBy("batch_date").count().collect()))
    rows = work_table(tables, bronze_rows_with_extras(lines, spec, _pieces(spark, sizes)), f"any-header-{spec.entities}")
    now = dt.datetime.now(dt.timezone.utc)
    stored = read_bronze(spark, tables, spec)
    fresh = envelope(new_rows(with_extras_hash(rows, spec), stored), spec, run_id, F.lit(now).cast("timestamp"))
    # The work table has each batch's rows together; only the search for stored ones takes them apart.
    append_bronze(fresh if stored is None else fresh.hint("rebalance", "batch_date"), tables, spec)
    checked = validate(encounter_preclean(rows) if spec is ENCOUNTERS else rows, CONTRACTS[spec.entities])
    write_quarantine(quarantine_rows(checked, spec, run_id, now), tables, f"{run_id}-{spec.entities}")
    return checked.select("source_file", "line_no", *[F.col(f"raw_{c}").alias(c) for c in spec.columns], "extra_columns", "is_valid")


FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_log_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("entity", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_inserted", T.LongType(), True),
        T.StructField("chunks_processed", T.LongType(), True),
        T.StructField("file_size_bytes", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)

_ENTITY_PATTERN = r"(patients|claims|encounters)[^/]*\.csv$"
_BATCH_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def _entity(path: str) -> str | None:
    """The feed that a landing file belongs to by its name."""
    return m.group(1) if (m := re.search(_ENTITY_PATTERN, path)) else None


def ingest_landing(
    spark: SparkSession,
    root: str,
    expected: Sequence[str],
    tables: Tables,
    run_id: str | Column,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Load each expected landing file into its Bronze table, all or nothing per file.

    A missing file is MISSING; a zero-byte or malformed file is FAILED and
    commits none of its rows; other files still load. Returns, and appends to
    the file log, one row per expected path.
    """
    started = dt.datetime.now(dt.timezone.utc)
    manifest = {r.path: r for r in landing_manifest(spark, root, expected).collect()}
    qualified = qualified_root(spark, root)
    entity_of = {p: _entity(p) for p in expected}

    outcomes: dict[str, dict] = {}
    for name, spec in FEEDS.items():
        paths = [p for p in expected if entity_of[p] == name and manifest[p].exists and (manifest[p].size_bytes or 0) > 0]
        if not paths:
            continue
        scan = scan_landing_csv(spark, [f"{qualified}/{p}" for p in paths], spec.columns)
        scan = scan.withColumn("source_file", relative_to(F.col("file_path"), qualified))
        verdicts = {
            r.source_file: (r.lines, r.file_error)
            for r in scan.groupBy("source_file").agg(F.count("line_no").alias("lines"), F.max("file_error").alias("file_error")).collect()
        }
        good = good_lines(scan).select(
            *spec.columns,
            "source_file",
            F.to_date(F.regexp_extract("source_file", _BATCH_PATTERN, 1)).alias("batch_date"),
            "line_no",
        )
        stats = {r.source_file: r.rows_inserted for r in load_bronze(spark, good, spec, tables, run_id).collect()}
        for p in paths:
            lines, error = verdicts.get(p, (0, "file has no header line"))
            outcomes[p] = dict(rows_read=int(lines), error=error, inserted=int(stats.get(p, 0)) if error is None else 0)

    finished = dt.datetime.now(dt.timezone.utc)
    rows = []
    for p in expected:
        m = manifest[p]
        entity = entity_of[p]
        if not m.exists:
            rows.append((p, entity, "MISSING", None, 0, None, None, "file not found in landing", started, finished))
            continue
        if (m.size_bytes or 0) == 0:
            rows.append((p, entity, "FAILED", 0, 0, 0, 0, "file is empty (0 bytes)", started, finished))
            continue
        if entity is None:
            rows.append((p, None, "FAILED", None, 0, None, m.size_bytes, "file name names no known entity", started, finished))
            continue
        o = outcomes[p]
        status = "SUCCESS" if o["error"] is None else "FAILED"
        chunks = -(-o["rows_read"] // chunk_rows)
        rows.append((p, entity, status, o["rows_read"], o["inserted"], chunks, m.size_bytes, o["error"], started, finished))
    dates = [dt.date.fromisoformat(m.group(1)) if (m := re.search(_BATCH_PATTERN, row[0])) else None for row in rows]
    rows = [(uuid.uuid4().int >> 65, row[0], date, *row[1:]) for row, date in zip(rows, dates)]
    log = spark.createDataFrame(rows, FILE_LOG_SCHEMA)
    # The run holds its batch date.
    log.withColumn("run_id", F.lit(run_id)).drop("batch_date").write.mode("append").parquet(tables.audit("file_log"))
    return log
