"""Small helpers for building feed rows and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalspark.schemas import CLAIMS, ENCOUNTERS, PATIENTS, FeedSpec


def record(spec: FeedSpec, line: str) -> dict[str, str]:
    return dict(zip(spec.columns, line.split(","), strict=True))


# One valid record of each feed, made up for the tests.
PATIENT = record(PATIENTS, "PAT-00a1b2c3d4,Noor,Okafor-Lind,1957-11-30,o,epo,2019-07-01,60614-2203,I10|E78")
CLAIM = record(CLAIMS, "CLM-0f0f0f0f0f0f,PAT-00a1b2c3d4,ENC-77aa77aa77,2025-05-09,j45.40,,412.75,309.1,paid,PROV-20931")
ENCOUNTER = record(ENCOUNTERS, "ENC-77aa77aa77,PAT-00a1b2c3d4,2025-05-07,2025-05-09,ER,FAC-318,1")


def feed_frame(spark: SparkSession, spec: FeedSpec, rows: list[dict]) -> DataFrame:
    """A feed table from dicts; missing lineage gets defaults, missing values are null."""
    fields = [T.StructField(c, T.StringType()) for c in spec.columns] + [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("line_no", T.LongType()),
    ]
    data = []
    for i, r in enumerate(rows, start=1):
        batch = r.get("batch_date", dt.date(2025, 1, 1))
        data.append(
            tuple(r.get(c) for c in spec.columns)
            + (r.get("source_file", f"landing/{batch}/{spec.entities}_t.csv"), batch, r.get("line_no", i))
        )
    return spark.createDataFrame(data, T.StructType(fields))


def normalise_value(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def row_set(rows) -> list[tuple]:
    return sorted((tuple(normalise_value(x) for x in r) for r in rows), key=repr)
