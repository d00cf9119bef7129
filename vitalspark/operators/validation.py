"""Declarative record validation.

A contract is an ordered list of fields. Each field has an ordered list of
checks; a check is a Column that is true when the value breaks it, paired with
the message to report. A field reports at most its first failing check, and a
cross-field check can ask whether an earlier field passed. Validation is a
projection only: no shuffle and no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A check gets the field context and returns (fails, message).
Check = Callable[["FieldContext"], tuple[Column, Column]]


@dataclass(frozen=True)
class FieldRule:
    """One contract field: its checks in order, how its text is parsed and how its typed value is made of that."""

    name: str
    checks: tuple[Check, ...] = ()
    parse: Callable[[Column], Column] | None = None
    typed: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Contract:
    entity: str
    fields: tuple[FieldRule, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


@dataclass
class FieldContext:
    """What a check can see: its raw value, all parsed values and the errors of earlier fields."""

    name: str
    raw: Column
    parsed_values: dict[str, Column]
    errors: dict[str, Column]

    @property
    def parsed(self) -> Column:
        return self.parsed_values[self.name]

    def passed(self, other: str) -> Column:
        return self.errors[other].isNull()


def reason_text(field_name: str, message: Column) -> Column:
    """One error as quarantine records show it: ('<field>',): <message>."""
    return F.concat(F.lit(f"('{field_name}',): "), message)


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Check every row of ``df`` against ``contract``.

    Output: the non-contract columns, ``raw_<field>`` with the input values, the
    typed field values under the field names, ``failed_fields`` (in field
    order), ``rejection_reason`` (null when valid) and ``is_valid``.
    """
    names = contract.names
    others = [F.col(c) for c in df.columns if c not in names]
    raws = [F.col(f"raw_{n}") for n in names]
    # Parsed once, for the checks and the typed values.
    parsed = {rule.name: F.col(f"_parsed_{rule.name}") if rule.parse else F.col(f"raw_{rule.name}") for rule in contract.fields}
    df = df.select(
        *others,
        *[F.col(n).alias(f"raw_{n}") for n in names],
        *[rule.parse(F.col(rule.name)).alias(f"_parsed_{rule.name}") for rule in contract.fields if rule.parse],
    )
    errors: dict[str, Column] = {}
    for rule in contract.fields:
        ctx = FieldContext(rule.name, F.col(f"raw_{rule.name}"), parsed, errors)
        pairs = [check(ctx) for check in rule.checks]
        errors[rule.name] = (
            F.coalesce(*[F.when(fails, msg) for fails, msg in pairs]) if pairs else F.lit(None).cast("string")
        )
    staged = df.select(
        *others,
        *raws,
        *[(rule.typed(parsed[rule.name]) if rule.typed else parsed[rule.name]).alias(rule.name) for rule in contract.fields],
        *[errors[n].alias(f"_err_{n}") for n in names],
    )
    err = {n: F.col(f"_err_{n}") for n in names}
    # Field names hold no commas; concat_ws skips nulls, and split keeps the
    # list in field order, all in generated code.
    listed = F.concat_ws(",", *[F.when(err[n].isNotNull(), F.lit(n)) for n in names])
    failed = F.when(listed == "", F.array().cast("array<string>")).otherwise(F.split(listed, ","))
    # One condition for each field: where only valid rows are wanted, they are filtered while the feed is read.
    valid = reduce(and_, [err[n].isNull() for n in names])
    reasons = F.concat_ws("; ", *[F.when(err[n].isNotNull(), reason_text(n, err[n])) for n in names])
    return staged.select(
        *others,
        *raws,
        *[F.col(n) for n in names],
        failed.alias("failed_fields"),
        F.when(~valid, reasons).alias("rejection_reason"),
        valid.alias("is_valid"),
    )


def rejection_rate(validated: DataFrame) -> DataFrame:
    """One row: rows in, rows rejected and their ratio (0 for empty input)."""
    return validated.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("is_valid")).alias("rows_rejected"),
    ).withColumn(
        "rejection_rate",
        F.col("rows_rejected").cast("double") / F.greatest(F.col("rows_in"), F.lit(1)).cast("double"),
    )
