"""Find near copies of documents with ProbMinHash.

A document is a weighted set of runs of five words. In ProbMinHash each run arrives again and again, at
exponential times whose rate is its weight, each time at a random register; a register keeps the run
that came first. Two documents agree in a register with the probability Jaccard similarity of their
sets. A run is dropped as soon as its next arrival is later than all registers' first ones. Documents
that agree in a band of registers are compared by the exact similarity of their sets of runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from vitalspark.llm.common import possible_members, stored

RUN = 5
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
BYTES_AT_ONCE = 1 << 21
SIMILAR = 0.8
WORTH_A_PASS = 0.05
SAMPLED_RUNS = 1 << 22

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
ROW_SCHEMA = "row bigint, doc_id bigint, text_key bigint, bands array<bigint>"
SET_SCHEMA = "node bigint, n int, marks binary, runs binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every word of all texts: its text's place in the list, and a 64-bit hash.

    Words are what white space separates. A hash is a sum over the word's bytes times powers of an odd
    number, taken from one running sum over all texts.
    """
    parts = [t.encode("utf-8", "replace") + b" " for t in texts]
    octets = np.frombuffer(b" " + b"".join(parts), np.uint8)
    space = SPACE[octets]
    begins, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.multiply.accumulate(np.full(len(octets), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[octets] * powers, dtype=np.uint64)])
    back = np.multiply.accumulate(np.full(len(octets), BASE_INVERSE))
    starts = np.cumsum([1, *map(len, parts)])
    return np.searchsorted(starts, begins, "right") - 1, mixed((sums[ends] - sums[begins]) * back[begins])


def word_runs(doc: np.ndarray, words: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct runs, sorted: its place, a 44-bit hash of the run, and how often it occurs.

    A document with fewer than ``RUN`` words has one run, of all its words.
    """
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, whole = words * BASE, np.ones(len(words), bool)
    for k in range(1, RUN):
        whole = np.concatenate([doc[k:] == doc[:-k], np.zeros(min(k, len(doc)), bool)])[: len(doc)]
        later = np.concatenate([words[k:], np.zeros(min(k, len(doc)), np.uint64)])[: len(doc)]
        total = total + np.where(whole, later * (BASE ** np.uint64(k + 1)), np.uint64(0))
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    use = whole | (first & (np.bincount(doc, minlength=docs)[doc] < RUN))
    keys, counts = np.unique((doc[use].astype(np.uint64) << np.uint64(44)) | (mixed(total[use]) >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def signatures(doc: np.ndarray, runs: np.ndarray, weights: np.ndarray, docs: int) -> np.ndarray:
    """The run that first reaches each register: ``docs`` x ``REGISTERS``."""
    first = np.full(docs * REGISTERS, np.inf)
    winner = np.zeros(docs * REGISTERS, np.uint64)
    time, latest, arrival = np.zeros(len(runs)), np.full(docs, np.inf), 0
    while len(runs):
        arrival += 1
        draw = mixed(runs * np.uint64(2 * arrival + 1) + np.uint64(arrival) * BASE)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weights
        going = time < latest[doc]
        doc, runs, weights, time, draw = doc[going], runs[going], weights[going], time[going], draw[going]
        place = doc * REGISTERS + (mixed(draw + np.uint64(1)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        winner[place[won]] = runs[won]
        touched = np.unique(doc[won])
        latest[touched] = first.reshape(docs, REGISTERS)[touched].max(1)
    return winner.reshape(docs, REGISTERS)


def text_keys(doc: np.ndarray, words: np.ndarray, docs: int) -> pa.Array:
    """A hash of each document's words in their order; null without words."""
    n_words = np.bincount(doc, minlength=docs)
    order = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    key = np.zeros(docs, np.uint64)
    np.add.at(key, doc, mixed(words + order.astype(np.uint64) * BASE))
    return pa.array(mixed(key).view(np.int64), mask=n_words == 0)


def parity_marks(runs: np.ndarray) -> bytes:
    """One or two bits a run: whether an odd number of the runs falls on the bit.

    Two sets' marks differ in at most as many bits as there are runs that only one of them has.
    """
    size = 1 << max(6, (len(runs) - 1).bit_length())
    return np.packbits((np.bincount(runs & np.uint32(size - 1), minlength=size) & 1).astype(bool), bitorder="little").tobytes()


def _in_parts(texts: list[str]) -> Iterator[np.ndarray]:
    """The texts' places, in parts of about ``BYTES_AT_ONCE``."""
    ends = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
    return (part for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1) if len(part))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with a hash of all its words and the hashes of its bands."""
    for batch in batches:
        texts = [t or "" for t in batch.column(2).to_pylist()]
        for part in _in_parts(texts):
            doc, words = word_hashes([texts[i] for i in part])
            at, runs, counts = word_runs(doc, words, len(part))
            found = signatures(at, runs, 1 + np.log(counts), len(part)).reshape(len(part), BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(part), BANDS)).copy()
            for k in range(ROWS):
                bands = mixed(bands * BASE + found[:, :, k])
            rows, ids = (batch.column(c).slice(part[0], len(part)) for c in (0, 1))
            lists = pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows, ids, text_keys(doc, words, len(part)), lists], ["row", "doc_id", "text_key", "bands"])


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's node, number of runs, parity marks and sorted runs as 32-bit integers."""
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for part in _in_parts(texts):
            doc, words = word_hashes([texts[i] for i in part])
            at, runs, _ = word_runs(doc, words, len(part))
            sizes = np.bincount(at, minlength=len(part))
            sets = np.split((runs >> np.uint64(12)).astype("<u4"), np.cumsum(sizes)[:-1])
            arrays = [pa.array(sizes, pa.int32()), pa.array(map(parity_marks, sets), pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([text_keys(doc, words, len(part)), *arrays], ["node", "n", "marks", "runs"])


@F.pandas_udf(BooleanType())
def can_be_similar(left: pd.Series, right: pd.Series, runs: pd.Series) -> pd.Series:
    """Whether two sets with ``runs`` runs in all can be similar by their marks. True for all that are."""

    def differing(a: bytes, b: bytes) -> int:
        words = min(len(a), len(b)) // 8
        a, b = (np.bitwise_xor.reduce(np.frombuffer(x, "<u8").reshape(-1, words), axis=0) for x in (a, b))
        return int.from_bytes((a ^ b).tobytes(), "little").bit_count()

    most = (1 - SIMILAR) / (1 + SIMILAR) * runs + 1e-6
    return pd.Series([differing(a, b) for a, b in zip(left, right)], dtype=float) <= most


@F.pandas_udf(DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two sorted sets of runs."""

    def of(a: bytes, b: bytes) -> float:
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        if min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
            return 0.0
        both = np.concatenate([a, b])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared / max(1, len(both) - shared)

    return pd.Series([of(a, b) for a, b in zip(left, right)], dtype=float)


def _common_runs(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Runs that several texts of a sample share, sorted, and how many do. The sample's size does not grow with ``sets``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays([pa.array(flat.astype(np.int64))], ["run"])

    total = sets.agg(F.sum(F.length("runs") / 4)).first()[0] or 1
    sample = sets.where(F.pmod("node", F.lit(1 << 30)) < int(min(1.0, SAMPLED_RUNS / total) * (1 << 30)))
    counts = sample.select("runs").mapInArrow(listed, "run bigint").groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 2").toArrow()
    runs, times = (counts.column(c).to_numpy() for c in ("run", "n"))
    order = np.argsort(runs)
    return runs[order].astype("<u4"), times[order]


def _rarest_runs(sets: DataFrame) -> DataFrame:
    """``node``, its number of runs ``n`` and the ``rarest`` of them, in an order that is the same for all nodes.

    Two similar sets share all but ``1 - SIMILAR`` of the larger one, so the first run that they share is
    among those listed for both. Common runs come last; a sample is enough to know them, since the order
    decides only how many pairs are looked at, never which are found.
    """
    common = sets.sparkSession.sparkContext.broadcast(_common_runs(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, times = common.value
        for batch in batches:
            sizes, lists = [], []
            for octets in batch.column(1).to_pylist():
                own = np.frombuffer(octets, "<u4")
                often = np.zeros(len(own), np.int64)
                if len(runs):
                    at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
                    often = np.where(runs[at] == own, times[at], 0)
                sizes.append(len(own))
                lists.append(own[np.lexsort((own, often))][: int((1 - SIMILAR) * len(own) + 1e-6) + 1].view(np.int32))
            arrays = [batch.column(0), pa.array(sizes, pa.int32()), pa.array(lists, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "n", "rarest"])

    return sets.select("node", "runs").mapInArrow(rarest, "node bigint, n int, rarest array<int>")


def _remaining_pairs(sets: DataFrame, unsettled: DataFrame) -> DataFrame:
    """All pairs of ``unsettled`` nodes (``node, group``) of different groups that can be similar, as ``a, b, ga, gb``.

    Sets that first share a run at some place in their order share at most what follows it in either.
    """
    rarest = _rarest_runs(possible_members(sets, unsettled, "node"))
    entries = stored(rarest.join(unsettled, "node").select("node", "group", "n", F.posexplode("rarest").alias("place", "run")), "rarest-runs")
    shared = stored(entries.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("run"), "shared-runs")
    entries = stored(possible_members(entries, shared, "run").join(shared, "run").select("run", "node", "group", "n", (F.col("n") - F.col("place")).alias("rest")), "shared-entries")
    left, right = (entries.select("run", *[F.col(c).alias(f"{c}_{n}") for c in ("node", "group", "n", "rest")]) for n in "ab")
    needed = SIMILAR / (1 + SIMILAR) * (F.col("n_a") + F.col("n_b")) - 1e-6
    possible = (F.col("group_a") < F.col("group_b")) & (F.least("rest_a", "rest_b") >= needed)
    return left.join(right, "run").where(possible).groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).agg(
        F.first("group_a").alias("ga"), F.first("group_b").alias("gb")
    )


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The groups (``a, b``) of those ``pairs`` (``a, b, ga, gb``) that are similar.

    Marks of one or two bits a run rule out nearly all others, so only the sets of near pairs are shuffled.
    """
    left, right = (sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "marks")]) for side in "ab")
    marked = pairs.join(left, F.col("a") == F.col("node_a")).join(right, F.col("b") == F.col("node_b"))
    marked = marked.where(F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b") - 1e-6)
    near = stored(marked.where(can_be_similar("marks_a", "marks_b", F.col("n_a") + F.col("n_b"))).select("a", "b", "ga", "gb"), "near-pairs")
    left, right = (possible_members(sets.select(F.col("node").alias(side), F.col("runs").alias(f"runs_{side}")), near, side) for side in "ab")
    similar = near.join(left, "a").join(right, "b").where(similarity("runs_a", "runs_b") >= SIMILAR)
    return stored(similar.select(F.col("ga").alias("a"), F.col("gb").alias("b")), "similar")


def _joined(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the groups that ``links`` connect made one."""
    joined = components(links).select(F.col("node").alias("group"), F.col("group").alias("new"))
    return nodes.join(joined, "group", "left").select("node", "rank", F.coalesce("new", "group").alias("group"))


def components(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links`` (``a, b``): the lowest node that it is linked with, directly or not.

    Each node takes the lowest group of its neighbours and then that group's own group, until nothing changes.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        jump = groups.select(F.col("node").alias("via"), F.col("group").alias("far"))
        moved = stored(lower.join(jump, "via").select("node", F.least("via", "far").alias("group"), (F.least("via", "far") != F.col("old")).alias("moved")), "groups")
        groups = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return groups


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``group_id`` (the group's lowest id) and ``copies`` (rows in the group).

    Documents are linked if the Jaccard similarity of their sets of five-word runs is ``SIMILAR`` or more, or
    their words are the same. A group is whatever links connect. Null and blank texts are groups of their
    own. Repeated ids share a group if their texts do; a null id counts as the lowest.

    Texts with the same words are one node. In each bucket of nodes that agree in a band, all are compared
    with one centre, so the pairs grow with the bucket, not with its square. Further passes take the next
    centres, for buckets that hold several groups, while at least ``WORTH_A_PASS`` of what they compare is
    similar; they make large groups cheap and settle nothing else. In the buckets that still hold several groups, all pairs that share enough of their rarest runs to be
    similar are compared, so texts that have only a template in common cost little and no similar pair is left out.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return _row_groups(rows).drop("row")


def _row_groups(rows: DataFrame) -> DataFrame:
    """The groups of ``rows`` (``row, doc_id, text``), with each one's ``row`` and whether it ``is_first`` in its group.

    The texts are read twice: for the signatures of all, then for the sets of those that share a bucket.
    """
    signed = stored(rows.mapInArrow(_sign, ROW_SCHEMA), "signatures")
    buckets = signed.where("text_key IS NOT NULL").select(F.col("text_key").alias("node"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    shared = stored(shared.select("bucket"), "shared-buckets")
    buckets = stored(possible_members(buckets, shared, "bucket").distinct().join(shared, "bucket"), "bucket-nodes")
    buckets = stored(buckets.join(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket"), "buckets")
    # The nodes that share the most buckets with others lie in the middle of their group, and are centres first.
    nodes = stored(buckets.groupBy("node").agg((-F.sum("n")).alias("rank"), F.col("node").alias("group")), "nodes")
    sets = possible_members(rows.select("text").mapInArrow(_list_runs, SET_SCHEMA), nodes, "node")
    sets = stored(sets.groupBy("node").agg(F.first(F.struct("n", "marks", "runs")).alias("s")).select("node", "s.*"), "runs")
    while True:
        grouped = buckets.join(nodes, "node")
        centres = grouped.groupBy("bucket").agg(
            F.min(F.struct("rank", "node", "group")).alias("c"), F.min("group").alias("low"), F.max("group").alias("high")
        ).where("low != high").select("bucket", F.col("c.node").alias("centre"), F.col("c.group").alias("centre_group"))
        pairs = stored(grouped.join(centres, "bucket").where("group != centre_group").groupBy(F.col("node").alias("a"), F.col("centre").alias("b")).agg(
            F.first("group").alias("ga"), F.first("centre_group").alias("gb")
        ), "pairs")
        links = _links(pairs, sets)
        n_links, n_pairs = links.count(), pairs.count()
        # A bucket of two nodes is settled by its one comparison.
        buckets = buckets.where("n > 2")
        if not n_links:
            break
        used = pairs.select(F.col("b").alias("node")).distinct().withColumn("used", F.lit(True))
        nodes = nodes.join(used, "node", "left").withColumn("rank", F.when(F.col("used"), F.abs("rank")).otherwise(F.col("rank"))).drop("used")
        nodes = stored(_joined(nodes, links.distinct()), "nodes")
        if n_links < WORTH_A_PASS * n_pairs:
            break
    if n_pairs:
        grouped = buckets.join(nodes, "node")
        several = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
        unsettled = stored(grouped.join(several, "bucket").select("node", "group").distinct(), "unsettled")
        links = _links(stored(_remaining_pairs(sets, unsettled), "pairs"), sets).distinct()
        if not links.isEmpty():
            nodes = stored(_joined(nodes, links), "nodes")
    member = signed.select("row", "doc_id", F.col("text_key").alias("node")).join(nodes.select("node", "group"), "node", "left")
    member = member.select("row", "doc_id", F.coalesce("group", "node").alias("group"))
    sizes = member.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
    # Stored on its own, so that the join below can split a group that holds a large part of all rows.
    sizes = stored(sizes.where("copies > 1"), "sizes")
    return member.join(sizes, "group", "left").select(
        "row",
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("is_first"),
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies: the one with the lowest id, null first. Repeated and null ids are told apart by row."""
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-docs")
    groups = _row_groups(keyed.select(F.col("_row").alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")))
    others = groups.where("NOT is_first").select(F.col("row").alias("_row"))
    return keyed.join(others, "_row", "left_anti").drop("_row")
