"""Quality rules of documents, evaluated once and kept in a ledger of failure bits.

The ledger stores one bit for each failed rule beside the measurements. A policy is a set of
rules; new versions of a policy, and the effect of each single rule, are read from the ledger
without touching the texts again. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import WORD_PATTERN

SYMBOLS = r"[#*$%&|<>]"

# The rules in the order of their bits: each holds when a document fails it.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "mostly_repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "many_repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# Policies by version: the rules that a kept document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "mostly_repeated_words"),
    "strict": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns that are computed once per row.

    They come out of a generator, so the optimizer can't copy an expression into each place that uses
    it, such as the body of a loop over another array.
    """
    kept = df.drop(*columns)
    return df.select(*[F.col(f"`{c}`") for c in kept.columns], F.inline(F.array(F.struct(*[v.alias(k) for k, v in columns.items()]))))


def _repeated_windows(windows: Column) -> Column:
    """Positions of the windows whose hash occurs twice or more in the sorted (hash, position) pairs."""
    again = F.filter(
        windows,
        lambda x, i: (x.h == F.get(windows, i - 1).h) | (x.h == F.get(windows, i + 1).h),
    )
    return F.sort_array(F.transform(again, lambda x: x.i))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measurements that the rules use.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words in three-word windows
    found at least twice, the first included; windows are compared by 64-bit hashes). Null or empty
    texts measure 0 everywhere. Existing columns of these names are replaced. Each text is handled
    within its row, in time that grows with its length times the logarithm of it.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    read = _once(
        docs,
        _words=F.regexp_extract_all(body, F.lit(WORD_PATTERN), F.lit(0)),
        _lines=F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD_PATTERN)),
        n_symbols=F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"),
    ).drop(text)
    sized = _once(
        read,
        n_words=F.size("_words").cast("bigint"),
        word_chars=F.length(F.array_join("_words", "")).cast("bigint"),
        n_lines=F.size("_lines").cast("bigint"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        _hashes=F.transform("_words", lambda w: F.xxhash64(w)),
    ).drop("_words", "_lines")
    hashes = F.col("_hashes")
    grams = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
    )
    windows = _once(sized, _windows=F.sort_array(grams)).drop("_hashes")
    found = _once(windows, _at=_repeated_windows(F.col("_windows"))).drop("_windows")
    at = F.col("_at")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    return _once(found, n_repeat_words=covered).drop("_at")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``measure`` with ``failures``: a bit for each rule of ``RULES`` that the document fails."""
    bits = F.lit(0).cast("bigint")
    for i, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return measure(docs, text).withColumn("failures", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by distinct failure bits, of which there are at most two to the
    power of the number of rules. An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")).count()
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << list(RULES).index(rule)
        failed = F.col("bits").bitwiseAND(F.lit(bit).cast("bigint")) != 0
        count = lambda when: F.coalesce(F.sum(F.when(when, F.col("count"))), F.lit(0))
        sums.append(F.struct(F.lit(rule).alias("rule"), count(failed).alias("failed"), count(F.col("bits") == bit).alias("only_this")))
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
