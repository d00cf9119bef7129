"""Prefix trie of conversations, built by collapsing equal conversations first.

Turns are reduced to digests before anything is shuffled. Equal conversations become one weighted sequence
with the list of conversations that end there; sequences that begin a longer one drop out by an anti-join,
and what is left are the leaves. The weighted prefixes of the sequences, added up, are the trie's nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.common import stored

NODE = ["depth", "a", "b"]  # a node's depth, and 128 bits from its turns
BLOCK_BITS = 12  # running totals are taken over blocks of so many turns, then over the blocks
COMMON = 1 << 16  # at most so many nodes are common, however many there are


def turn_digests(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, turn, a, b, length``: each turn's role and text as two 64-bit hashes, and the text's code points.

    Null roles and texts count as empty. Turns without a conversation id belong to no conversation and are left out.
    """
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    hashes = [F.xxhash64(F.lit(salt), *words).alias(salt) for salt in "ab"]
    rows = turns.where(F.col(conv_id).isNotNull())
    return rows.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"), *hashes, F.char_length(words[1]).cast("bigint").alias("length"))


def numbered(digests: DataFrame) -> DataFrame:
    """``digests`` with each turn's ``depth``: 1 for a conversation's first turn. Null turns come first; ties go by content.

    The turns of a long conversation may lie in several tasks, each of which counts its own.
    """
    order = ["conv_id", "turn", "a", "b"]
    ordered = digests.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-turns").withColumn("part", F.shiftright("at", 33))
    runs = ordered.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    runs = runs.select("conv_id", "part", (F.col("first") - before - 1).alias("start"))
    return ordered.join(runs, ["conv_id", "part"]).select("conv_id", (F.col("at") - F.col("start")).alias("depth"), "a", "b", "length")


def _running(rows: DataFrame, total: Callable[[Column], Column], add: Callable[[Column, Column], Column], names: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` with each of ``names`` replaced by its running total along the conversation's depth."""
    rows = rows.withColumn("block", F.shiftright("depth", BLOCK_BITS))
    order = [F.col(c).desc() if backwards else F.col(c).asc() for c in ("depth", "block")]
    blocks = rows.groupBy("conv_id", "block").agg(*[total(F.col(n)).alias(f"_{n}") for n in names])
    earlier = Window.partitionBy("conv_id").orderBy(order[1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({f"_{n}": total(F.col(f"_{n}")).over(earlier) for n in names}).where(F.col(f"_{names[0]}").isNotNull())
    inside = Window.partitionBy("conv_id", "block").orderBy(order[0])
    rows = rows.withColumns({n: total(F.col(n)).over(inside) for n in names}).join(blocks, ["conv_id", "block"], "left")
    return rows.withColumns({n: add(F.col(n), F.coalesce(f"_{n}", F.lit(0))) for n in names}).drop("block", *[f"_{n}" for n in names])


def _with_nodes(rows: DataFrame, nodes: DataFrame, common: Column) -> DataFrame:
    """``rows`` joined to ``nodes`` by ``NODE``. The few ``common`` nodes are broadcast, so that no task gets all their rows."""
    often, keys = nodes.where(common), nodes.select(*NODE).where(common)
    return rows.join(F.broadcast(often), NODE).unionByName(
        rows.join(F.broadcast(keys), NODE, "left_anti").join(nodes.where(~common), NODE)
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and which conversation ends where, from numbered turns (``conv_id, depth, a, b, length``).

    A node stands for all conversations that begin with the same turns; the root has none and holds all.
    Nodes have ``depth, a, b``, ``conv_id`` (the lowest of its conversations), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below it, itself included) and ``saved``: over all nodes
    below it, itself included, the length of the last text times the conversations that needn't repeat it.
    The second table has ``conv_id, depth, a, b`` for every conversation. ``conversations`` (``conv_id``)
    names further ones, which may have no turns and then end at the root. No conversations give no nodes.
    """
    own = {n: F.xxhash64(F.lit(n), "depth", "a", "b") for n in "ab"}
    steps = turns.select("conv_id", "depth", "length", *[own[n].alias(n) for n in "ab"], *[own[n].alias(f"own_{n}") for n in "ab"])
    prefixes = stored(_running(steps, F.bit_xor, lambda x, y: x.bitwiseXOR(y), ["a", "b"]), "prefixes")

    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    root = {"depth": F.lit(0).cast("bigint"), "a": F.lit(0).cast("bigint"), "b": F.lit(0).cast("bigint")}
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.withColumns(root))
    ends = stored(ends, "conversation-ends")

    sequences = stored(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "sequences")
    paths = prefixes.join(sequences.select("conv_id", "weight", F.col("depth").alias("end")), "conv_id")
    parents = {f"parent_{n}": F.col(n).bitwiseXOR(F.col(f"own_{n}")) for n in "ab"}
    paths = paths.withColumns(parents).drop("own_a", "own_b").unionByName(
        sequences.select("conv_id", "weight", F.col("depth").alias("end")).withColumns(root | {"length": F.lit(0).cast("bigint")}), allowMissingColumns=True
    )
    paths = stored(paths, "paths")
    leaves = sequences.join(paths.where("depth < end").select(*NODE).distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = stored(paths.join(leaves, "conv_id", "left").drop("end"), "paths")
    nodes = stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("first"), F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.count(F.lit(1)).alias("n_paths"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
    ), "nodes")
    # Each path has every depth once, so at most ``COMMON`` nodes hold more than this many of all steps.
    many = (nodes.agg(F.sum("n_paths")).first()[0] or 0) / COMMON
    common = F.col("n_paths") > many

    # A node's own saving counts once: on the path of its lowest conversation, which passes all nodes above it.
    counted = _with_nodes(paths, nodes.select(*NODE, "first", "n_convs", "n_paths"), common)
    saving = F.when(F.col("first") == F.col("conv_id"), (F.col("n_convs") - 1) * F.col("length")).otherwise(0)
    counted = _running(counted.select("conv_id", *NODE, saving.alias("saved")), F.sum, lambda x, y: x + y, ["saved"], backwards=True)
    saved = counted.groupBy(*NODE).agg(F.sum("saved").alias("saved"))

    below = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), F.struct(*NODE).alias("child"))
    children = below.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    above = _with_nodes(below, nodes.select(*NODE, "first", "n_paths"), common).select("child.*", F.col("first").alias("parent_conv_id"))
    nodes = nodes.join(saved, NODE).join(children, NODE, "left").join(above, NODE, "left")
    nodes = nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumnRenamed("first", "conv_id")
    return nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"), ends


def end_list_digests(ends: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 (lowercase hex) of their ids, ascending and joined by commas.

    The ids of a node run through one hash as they are read, so memory doesn't grow with their number.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*NODE, "ends_sha256"]
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if key == node:
                    state.update(b",%d" % conv_id)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest())))], schema)

    schema = pa.schema([*[(n, pa.int64()) for n in NODE], ("ends_sha256", pa.string())])
    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digests, "depth bigint, a bigint, b bigint, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    found = nodes.join(end_list_digests(ends), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
