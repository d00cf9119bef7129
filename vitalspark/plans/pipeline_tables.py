"""Where the warehouse's tables lie under its root folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..schemas import FeedSpec

# Rows by key are dealt over at least so many parts unless those get small, and over more when they get large.
LEAST_PARTS, SMALL_PART, LARGE_PART = 16, 20_000, 1_000_000


@dataclass
class Tables:
    """Paths of the warehouse tables under one root folder."""

    root: str
    work: list[str] = field(default_factory=list, compare=False)  # work tables written through this object
    keyed: dict[str, str] = field(default_factory=dict, compare=False)  # catalog names of those that are kept by key

    def bronze(self, spec: FeedSpec) -> str:
        return f"{self.root}/bronze/{spec.entities}_raw"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def audit(self, name: str) -> str:
        return f"{self.root}/audit/{name}"


def work_table(tables: Tables, df: DataFrame, name: str) -> DataFrame:
    """``df`` written beside the tables and read back, for steps that read it several times or outlive an executor."""
    path = f"{tables.root}/work/{name}-{uuid.uuid4().hex[:12]}"
    tables.work.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_work_table(tables: Tables, df: DataFrame, name: str, key: str, rows: int) -> DataFrame:
    """A work table of about ``rows`` rows, in which those of a key lie together.

    Spark groups and orders it by key without a shuffle, however often it is read. As columns, compressed, the rows
    take a fraction of what one shuffle of them takes. All rows of one key are read by one task.
    """
    spark, path = df.sparkSession, f"{tables.root}/work/{name}-{uuid.uuid4().hex[:12]}"
    tables.work.append(path)
    tables.keyed[path] = path.rsplit("/", 1)[1].replace("-", "_")
    parts = max(1, min(LEAST_PARTS, rows // SMALL_PART), -(-rows // LARGE_PART))
    df.write.option("compression", "zstd").option("path", path).bucketBy(parts, key).saveAsTable(tables.keyed[path])
    return spark.table(tables.keyed[path])


def remove_work(spark: SparkSession, tables: Tables, keep: int) -> None:
    """Remove the work tables written through ``tables`` after its first ``keep`` ones."""
    for path in tables.work[keep:]:
        if path in tables.keyed:
            spark.sql(f"DROP TABLE IF EXISTS {tables.keyed.pop(path)}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del tables.work[keep:]
