"""Null normalisation and strict text parsing for landing values.

Everything here returns a Column expression, so it runs inside Spark's
generated code and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the landing feeds use to mean "no value": the empty string and the
# standard null words of CSV tooling. Matching is exact (case and spaces count).
NULL_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# yyyy-MM-dd from year 1 on, optionally followed by a midnight time of day.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00| 00:00:00)?\z"

# Optional sign, digits, optional fraction, optional exponent. No spaces,
# currency signs, thousands separators or words such as inf.
_DIGITS = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = rf"^[+-]?{_DIGITS}([eE][+-]?[0-9]+)?\z"

# With an exponent of four digits or more, the value is zero or too wide for any type.
_NEAR_NUMBER = rf"^[+-]?{_DIGITS}([eE][+-]?0*[0-9]{{1,3}})?\z"
_FAR_ZERO = rf"^[+-]?((0+(\.0*)?|\.0+)[eE][+-]?|{_DIGITS}[eE]-)[0-9]+\z"

# Amounts are stored in cents; anything that does not fit decimal(12,2) is rejected.
MONEY_TYPE = "decimal(12,2)"
_WIDE_DECIMAL = "decimal(38,26)"


def null_normalize(col: Column | str, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """The value, or null when it is null or exactly one of ``null_words``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*null_words), c)


def strict_date(col: Column | str) -> Column:
    """Parse yyyy-MM-dd naming a real day (a midnight suffix allowed); null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def strict_number(col: Column | str) -> Column:
    """Parse plain or exponent decimal text, unrounded; null when malformed or too wide."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_NEAR_NUMBER), c.try_cast(_WIDE_DECIMAL)).when(c.rlike(_FAR_ZERO), F.lit(0).cast(_WIDE_DECIMAL))


def is_number(c: Column) -> Column:
    """Whether text is a plain or exponent decimal number of any size."""
    return c.rlike(NUMBER_PATTERN)


def is_negative(c: Column) -> Column:
    """Whether number text is below zero, however close to it."""
    return c.rlike(r"^-[0.]*[1-9]")


def to_money(parsed: Column) -> Column:
    """Round a parsed number half away from zero to cents; null when it does not fit."""
    return parsed.try_cast(MONEY_TYPE)
