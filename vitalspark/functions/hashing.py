"""Stable content hashes.

A hash is SHA-256 over the JSON text of a struct whose fields are given in a
fixed order, with nulls written out, so that null differs from any text and the
value does not depend on partitioning, run or load time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(*cols: str | Column) -> Column:
    """64 lower-case hex digits: SHA-256 of the JSON form of ``cols`` in the given order."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.to_json(F.struct(*exprs), {"ignoreNullFields": "false"}), 256)


def named_content_hash(names: list[str] | tuple[str, ...]) -> Column:
    """Content hash over columns taken in name order, as used for raw landing lines."""
    return content_hash(*sorted(names))
