"""Keep the last row per key by an explicit arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Written as ``max(struct(order..., values...))`` grouped by key, which Spark
    aggregates partially before the shuffle. A key that holds a large share of
    all rows is therefore reduced to one row per input partition first, instead
    of being gathered into one task as a window would.
    """
    keys = list(keys)
    order = list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.max(packed).alias("_last")).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in (*order, *values)]
    )
