"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batches run at 02:00 UTC on their batch date.
RUN_HOUR_UTC = 2


def batch_run_time(batch_date: Column | str, hour: int = RUN_HOUR_UTC) -> Column:
    """The instant ``batch_date`` at ``hour``:00:00 UTC, as a timestamp."""
    d = F.col(batch_date) if isinstance(batch_date, str) else batch_date
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400 + hour * 3600)


def instant(value: dt.datetime) -> Column:
    """A literal UTC instant, independent of the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def completed_years(birth: Column | str, as_of: Column | str) -> Column:
    """Whole years from ``birth`` to ``as_of``; a 29 February birthday falls on 1 March."""
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.col(as_of) if isinstance(as_of, str) else as_of
    ymd_b = F.year(b) * 10000 + F.month(b) * 100 + F.dayofmonth(b)
    ymd_a = F.year(a) * 10000 + F.month(a) * 100 + F.dayofmonth(a)
    return F.floor((ymd_a - ymd_b) / 10000).cast("int")


def age_band(age: Column | str) -> Column:
    """Reporting age bands: 0-17, 18-34, 35-49, 50-64 and 65+."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a < 18, "0-17")
        .when(a < 35, "18-34")
        .when(a < 50, "35-49")
        .when(a < 65, "50-64")
        .when(a.isNotNull(), "65+")
    )


def month_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "quarter")
