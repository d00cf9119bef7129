"""Group documents whose SimHash fingerprints differ in few bits, searched with BK-trees.

Each bit of a fingerprint says how most hashes of the text's three-word runs have that bit. Two
fingerprints within ``RADIUS`` bits agree in all but three of ``PARTS`` slices, so those that agree in the
same two slices form a shard, and every link lies within a shard. A shard's BK-tree hangs each fingerprint
below the first one, at an edge labelled with the distance between them; a search from a parent at
distance d follows only the edges d - ``RADIUS`` to d + ``RADIUS``. Shards of any size are cut into trees
of at most about ``TREE_SIZE`` fingerprints, and each tree meets all later ones of its shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from vitalspark.llm.common import WORD_PATTERN, stored
from vitalspark.llm.near_copies import components

RUN, SEED = 3, 42
RADIUS = 3
PARTS = (13, 13, 13, 13, 12)  # bits of each slice
TREE_SIZE = 2048
HASHED_AT_ONCE = 1 << 16
MOST_STEPS = 1 << 20  # tree nodes that one search may visit

WORDS = re.compile(WORD_PATTERN)
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def text_fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no word. A text of fewer than three words is one run."""
    words = WORDS.findall((text or "").translate(UPPER))
    if not words:
        return 0
    n = max(1, len(words) - RUN + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        part = words[at : min(at + HASHED_AT_ONCE, n) + RUN - 1]
        runs = map(" ".join, zip(*[part[k:] for k in range(RUN)])) if len(words) >= RUN else [" ".join(words)]
        hashes = np.array([xxh64_intdigest(run, SEED) for run in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([text_fingerprint(t) for t in texts], dtype="int64")


def build_trees(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree for each shard (0, 1, ...), all built level by level.

    Returns the places of the roots by shard, and the edges in ascending order: ``parent * 65 + distance``
    and the child that hangs there. Fingerprints that share a parent and a distance hang below the first.
    """
    roots = np.unique(shard, return_index=True)[1]
    above, left = roots[shard], np.arange(len(prints))
    left = left[above[left] != left]
    edges, children = [], []
    while len(left):
        label = above[left] * 65 + np.bitwise_count(prints[left] ^ prints[above[left]])
        found, first, member = np.unique(label, return_index=True, return_inverse=True)
        edges.append(found)
        children.append(left[first])
        above[left] = left[first][member]
        left = left[above[left] != left]
    edges = np.concatenate([np.zeros(0, np.int64), *edges])
    order = np.argsort(edges)
    return roots, edges[order], np.concatenate([np.zeros(0, np.int64), *children])[order]


def search_trees(prints: np.ndarray, trees: tuple[np.ndarray, np.ndarray, np.ndarray], wanted: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``wanted``, place in ``prints``) of fingerprints within ``RADIUS`` in the same shard."""
    roots, edges, children = trees
    query, node, pairs = np.arange(len(wanted)), roots[shard], []
    while len(query):
        distance = np.bitwise_count(wanted[query] ^ prints[node]).astype(np.int64)
        near = distance <= RADIUS
        pairs.append((query[near], node[near]))
        low = np.searchsorted(edges, node * 65 + np.maximum(distance - RADIUS, 0))
        n = np.searchsorted(edges, node * 65 + np.minimum(distance + RADIUS, 64), "right") - low
        query = np.repeat(query, n)
        node = children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(query))]
    return tuple(np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))


def _lowest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the lowest place that the links ``left, right`` connect it with."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[left], group[right])
        new = group.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, group[left], low)
        np.minimum.at(new, group[right], low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _shard_links(prints: np.ndarray, shard: np.ndarray, in_tree: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between each fingerprint and the first one that it is connected with in its shard."""
    members = np.flatnonzero(in_tree)
    names, slot, sizes = np.unique(shard[members], return_inverse=True, return_counts=True)
    trees = build_trees(prints[members], slot)
    queries = np.flatnonzero(asks & np.isin(shard, names))
    slots = np.searchsorted(names, shard[queries])
    group, places = np.arange(len(prints)), np.arange(len(prints))
    for part in np.split(np.arange(len(queries)), np.flatnonzero(np.diff(np.cumsum(sizes[slots]) // MOST_STEPS)) + 1):
        found, node = search_trees(prints[members], trees, prints[queries[part]], slots[part])
        group = _lowest(len(prints), np.concatenate([places, queries[part][found]]), np.concatenate([group, members[node]]))
    linked = np.flatnonzero(group != places)
    return prints[linked], prints[group[linked]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of all shards of a partition, whose rows (``shard, print, role``) are ordered by shard."""
    held = np.zeros((3, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        shard, prints, role = held
        # The last shard may go on in the next batch.
        ready = len(shard) if batch is None or not len(shard) else int(np.searchsorted(shard, shard[-1]))
        if ready:
            a, b = _shard_links(prints[:ready].view(np.uint64), shard[:ready], role[:ready] & 1 > 0, role[:ready] & 2 > 0)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            held = held[:, ready:]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints (``print``) within ``RADIUS`` bits, directly or over others."""
    lows = [sum(PARTS[:k]) for k in range(len(PARTS))]
    slices = [F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << bits) - 1)) for low, bits in zip(lows, PARTS)]
    shards = [F.xxhash64(F.lit(i), F.lit(j), slices[i], slices[j]) for i, j in combinations(range(len(PARTS)), len(PARTS) - RADIUS)]
    entries = prints.select("print", F.explode(F.array(*shards)).alias("shard"))
    sizes = stored(entries.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shard-sizes")
    trees = F.ceil(F.col("n") / TREE_SIZE)
    entries = entries.join(sizes, "shard").select("shard", "print", F.pmod(F.xxhash64("print"), trees).alias("own"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("other"))
    # The lower tree of each two is searched for the fingerprints of the higher one. Should two shards get the
    # same hash, fingerprints are compared that needn't be, and no link is lost or made up.
    role = F.when(F.col("own") == F.col("other"), 3).when(F.col("own") < F.col("other"), 1).otherwise(2).cast("bigint")
    cell = F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))
    cells = entries.select(cell.alias("cell"), "print", role.alias("role")).repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(_links, "a bigint, b bigint").distinct()


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``RADIUS`` bits or fewer; ``component_id`` is the
    lowest id that links reach, the document's own included. Texts without words have fingerprint zero and
    are linked like all others. Null ids keep their row and never count as the lowest, unless all are null.
    """
    signed = stored(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), fingerprint(F.col(text)).alias("print")), "fingerprints")
    prints = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(stored(fingerprint_links(prints), "fingerprint-links")).withColumnRenamed("node", "print")
    grouped = stored(prints.join(groups, "print", "left").select("print", "first", F.coalesce("group", "print").alias("group")), "grouped-fingerprints")
    lowest = stored(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "lowest-ids")
    found = stored(grouped.join(lowest, "group").select("print", "component_id"), "fingerprint-groups")
    return signed.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
