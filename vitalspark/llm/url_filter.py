"""Allow or block web addresses by lists of hosts and folders.

Every url has a few keys that a list could name: each parent domain of its host, joined with each
folder above its page. A blocked Bloom filter of the listed keys passes those that may be listed,
and an exact hash join removes the filter's false positives. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import possible_members

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, longest_host: int, longest_path: int) -> Column:
    """Parent domains times folders, as ``host/folder/``, no longer than the longest listed ones.

    One character more than the longest host is kept, so that a label cut in two never equals a listed host.
    """
    labels = F.split(F.right(host, F.lit(longest_host + 1)), r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    parts = F.split(F.left(path, F.lit(longest_path)), "/")
    folders = F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/"))
    )
    paths = F.array_union(folders, F.when(F.length(path) <= longest_path, F.array(path)).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge_urls(
    rows: DataFrame, listed: DataFrame, url: str = "url", unlisted: str = "allow", blocks: int = 1 << 16
) -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``verdict`` (existing columns of these names are replaced).

    ``listed`` has ``host``, ``path`` and ``verdict``. An entry fits its host and all subdomains. A path
    that ends in ``/`` fits every path that starts with it; any other path fits only itself. The longest
    fitting entry decides, for equal length the first by text. Urls that no entry fits get ``unlisted``,
    as do null urls and those without ``://``, whose host and path are empty. Entries without a host or
    verdict are ignored; of repeated entries the first verdict by text holds. The filter has ``blocks``
    64-bit words however long the list is: a longer list passes more keys to the join, never other verdicts.
    """
    rules = (
        listed.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where("host != '' AND verdict IS NOT NULL")
        .groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("h"), F.length("path").alias("p"))
        .agg(F.min("verdict").alias("verdict"))
    )
    longest = rules.agg(F.max("h"), F.max("p")).first()
    rows = rows.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.lit(None).cast("string")})
    if longest[0] is None:
        return rows.withColumn("verdict", F.lit(unlisted))
    keys = rows.where("host != ''").select("host", "path").distinct().select(
        "host", "path", F.explode(_keys(F.col("host"), F.col("path"), *longest)).alias("key")
    )
    possible = possible_members(keys, rules, "key", blocks)
    decided = (
        possible.join(rules, "key").groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("key")).alias("order"), F.col("key"), F.col("verdict"))).alias("_decided"))
    )
    return (
        rows.drop("rule", "verdict").join(decided, ["host", "path"], "left")
        .withColumns({"rule": F.col("_decided.key"), "verdict": F.coalesce("_decided.verdict", F.lit(unlisted))})
        .drop("_decided")
    )
