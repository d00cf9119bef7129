"""Look up a key's dated rows as of another row's place in time.

A key's dated rows become one sorted array, which the other table joins by key. The arrays are bounded by the
dates a key can have (one batch a day), and a key that holds a large share of the other table is an ordinary
skewed join that adaptive execution splits; no window gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timelines(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """Per key, ``timeline``: its rows as structs, ascending by ``order``."""
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*order, *values))).alias("timeline"))


def last_where(timeline: Column, condition) -> Column:
    """The last entry that meets ``condition``; null if none does."""
    return F.try_element_at(F.filter(timeline, condition), F.lit(-1))


def first_where(timeline: Column, condition) -> Column:
    """The first entry that meets ``condition``; null if none does."""
    return F.try_element_at(F.filter(timeline, condition), F.lit(1))
