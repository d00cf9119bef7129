"""Feed and audit-log tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class LazyTables(dict):
    """Tables of a folder, each read the first time it is used."""

    def __init__(self, spark: SparkSession, folder: str, names: dict[str, str]):
        super().__init__()
        self._spark, self._folder, self._names = spark, folder, names

    def __missing__(self, key: str) -> DataFrame:
        self[key] = df = read_table(self._spark, self._folder, self._names[key])
        return df
