"""Align the tokens of a byte-level vocabulary with those of a piece vocabulary, and count which go together.

Both token sequences write the same bytes, so each is known by where its tokens end. Places where tokens of
both end cut them into groups. Most groups hold one token of each side: while the ends are equal at the
current shift between the two sequences, the search jumps along them in doubling steps. Where they differ,
it walks both sides to the next common end and goes on with the new shift.

Neither vocabulary has tokens that run over a single space between two words, so what lies between such
spaces is encoded and aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import stored
from vitalspark.llm.token_files import PIECE_GAP, from_planes, to_planes

CACHED_PIECES = 450_000
FREQUENT_PAIRS = 1 << 20  # at most so many pairs are frequent, however many there are
COUNTED_AT_ONCE = 1 << 22
LONG_GROUP = 1 << 12  # pairs of one group that are listed singly
ROWS_AT_ONCE = 1 << 21  # characters of text, or remembered pairs, per batch that a task returns

# How byte-level vocabularies of this kind cut a text before they merge bytes.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_GAP = re.compile(r" \s|\s ")

LINKS_SCHEMA = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<binary>"


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """How many tokens of each side lie before each common end. Both lists ascend to the same last value."""
    cuts, i, j = [], 0, 0
    while i < len(a):
        step = 1
        while step:
            ahead = a[i : i + step]
            if ahead and ahead == b[j : j + step]:
                cuts.extend(zip(range(i + 1, i + len(ahead) + 1), range(j + 1, j + len(ahead) + 1)))
                i, j, step = i + len(ahead), j + len(ahead), 2 * step
            else:
                step //= 2
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            cuts.append((i, j))
    return cuts


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens within each group, as ``left << 32 | right``, with how often each is linked there, and where groups begin.

    ``cuts`` are the groups' bounds on both sides. In long groups tokens that recur are multiplied, not paired one by one.
    """
    (i, j), (n, m) = cuts[:-1].T, np.diff(cuts, axis=0).T
    short = n * m <= LONG_GROUP
    sizes = np.where(short, n * m, 0)
    group = np.repeat(np.arange(len(n)), sizes)
    place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pairs = np.stack([a[i[group] + place // m[group]] << 32 | b[j[group] + place % m[group]], np.ones(len(group), np.int64)], axis=1)
    if short.all():
        return pairs, np.concatenate([[0], np.cumsum(sizes)])
    found, groups = [pairs], [group]
    for g in np.flatnonzero(~short):
        (left, k), (right, l) = (np.unique(side[at[g] : at[g] + size[g]], return_counts=True) for side, at, size in ((a, i, n), (b, j, m)))
        found.append(np.stack([(left[:, None] << 32 | right).ravel(), (k[:, None] * l).ravel()], axis=1))
        groups.append(np.full(len(found[-1]), g))
    group = np.concatenate(groups)
    order = np.argsort(group, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(group[order], np.arange(len(n) + 1))


class Aligner:
    """Tokens and groups of texts, with those of pieces it has met before kept."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        byte_of, left = letter_bytes(), json.loads(tokenizer_json)
        special = {token["content"] for token in left["added_tokens"]}
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {bytes(byte_of[c] for c in name): i for name, i in left["model"]["vocab"].items() if name not in special}
        self.left = tiktoken.Encoding("left", pat_str=WORD_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.left_bytes = {i: token for token, i in ranks.items()}
        self.right = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = map(self.right.id_to_piece, range(self.right.get_piece_size()))
        self.right_bytes = [
            bytes([int(name[3:5], 16)]) if self.right.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.names = list(map(str, range(max(*self.left_bytes, len(self.right_bytes)) + 1)))
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _keep(self, pieces: list[str], a: list[int], b: list[list[int]]) -> None:
        """Align pieces whose left tokens ``a`` follow each other, and keep each one's groups as text, its number of left tokens and its pairs.

        Pieces that their tokens don't write byte by byte are found by halving, and kept as None.
        """
        octets = [b" " + p.encode() for p in pieces]
        flat = [i for ids in b for i in ids]
        left, right = [self.left_bytes[i] for i in a], [self.right_bytes[i] for i in flat]
        ends, bounds = list(accumulate(map(len, left))), list(accumulate(map(len, octets)))
        if not b"".join(left) == b"".join(right) == b"".join(octets):
            if len(pieces) == 1:
                self.known[pieces[0]] = None
                return
            half = len(pieces) // 2
            cut = bisect_left(ends, bounds[half - 1]) + 1
            self._keep(pieces[:half], a[:cut], b[:half])
            self._keep(pieces[half:], a[cut:], b[half:])
            return
        cuts = [(0, 0), *common_ends(ends, list(accumulate(map(len, right))))]
        bounds, places = np.array(bounds), np.fromiter(chain.from_iterable(cuts), np.int64, 2 * len(cuts)).reshape(-1, 2)
        pairs, at = linked_pairs(np.array(a), np.array(flat), places)
        packed, at = pairs.astype("<i8").tobytes(), (16 * at).tolist()
        left, right = [self.names[i] for i in a], [self.names[i] for i in flat]
        texts = [
            f"{left[i]}|{right[j]}" if k - i == l - j == 1 else f"{','.join(left[i:k])}|{','.join(right[j:l])}" for (i, j), (k, l) in pairwise(cuts)
        ]
        # Every piece ends where tokens of both sides end, so its groups are a stretch of all groups.
        stops = np.concatenate([[0], np.searchsorted(np.array(ends)[places[1:, 0] - 1], bounds) + 1])
        counts, stops = np.diff(places[stops, 0]).tolist(), stops.tolist()
        for piece, count, begin, end in zip(pieces, counts, stops, stops[1:]):
            self.known[piece] = ";".join(texts[begin:end]), count, packed[at[begin] : at[end]]

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > CACHED_PIECES:
            self.older, self.known = self.known, {}
        self.known.update((p, self.older[p]) for p in pieces if p in self.older)
        new = [p for p in pieces if p not in self.known]
        words = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        if words:
            self._keep(words, self._left_ids(" " + " ".join(words)), self.right.encode(words, num_threads=1))
        for piece in set(new) - set(words):
            self._keep([piece], self._left_ids(" " + piece), [self.right.encode(piece)])

    def _left_ids(self, text: str) -> list[int]:
        return self.left.encode_ordinary(text)

    def align(self, text: str | None) -> tuple[str, tuple[int, int, int, int], np.ndarray, np.ndarray]:
        """The groups as text, four counts (tokens of each side, groups, links), and the distinct linked pairs with their numbers of links."""
        nothing = "", (0, 0, 0, 0), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return nothing
        pieces = PIECE_GAP.split(text) if WIDE_GAP.search(f" {text} ") else text.split(" ")
        known = self.known
        new = {p for p in pieces if p not in known}
        if new:
            self._learn(new)
            if len(self.known) <= len(new):  # the memory was renewed
                self._learn(set(pieces))
            known = self.known
        found = [known[p] for p in pieces]
        if None in found:
            return nothing
        texts, counts, pairs = zip(*found)
        pairs = np.frombuffer(b"".join(pairs), "<i8").reshape(-1, 2)
        distinct, place = np.unique(pairs[:, 0], return_inverse=True)
        times = np.bincount(place, pairs[:, 1]).astype(np.int64)
        groups, n_a = ";".join(texts), sum(counts)
        n_groups = groups.count("|")
        return groups, (n_a, groups.count(",") + 2 * n_groups - n_a, n_groups, int(times.sum())), distinct, times


@lru_cache(maxsize=1)
def shared_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner that all tasks of one Python worker use in turn."""
    return Aligner(tokenizer_json, piece_model)


def aligned_tokens(docs: DataFrame, tokenizer_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Each row's token groups by a byte-level vocabulary (a tokenizer's JSON file) and a sentencepiece model, as ``LINKS_SCHEMA`` has them: counts, ``groups`` and the compressed ``links``.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3``, or with ``digest`` as the SHA-256 of that. Null and empty
    texts, and those that the tokens don't write byte by byte, have no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as tokenizer, open(piece_path, "rb") as model:
        files = tokenizer.read(), model.read()
    schema = pa.schema([*[(n, pa.int64()) for n in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()), ("links", pa.list_(pa.binary()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*files)
        for batch in batches:
            rows, size = [], 0
            for row, key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                groups, counts, pairs, times = aligner.align(body.as_py())
                if digest and groups:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
                links = [p for part in (pairs >> 32, pairs & 0xFFFFFFFF, times) for p in to_planes(part)] if len(pairs) else []
                rows.append((row, key, *counts, groups, links))
                size += len(groups) + len(pairs)
                if size > ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return numbered.mapInArrow(align, LINKS_SCHEMA)


def _unpacked(links: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row's distinct pairs (ascending) and their numbers of links."""
    third = len(links) // 3
    left, right, times = (from_planes(links[k : k + third]).astype(np.int64) for k in range(0, len(links), third or 1)) if links else [np.zeros(0, np.int64)] * 3
    return left << 32 | right, times


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number ``n`` of rows that hold it linked, and whether none has more with the same left token (``best``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def totals() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for links in batch.column(0).to_pylist():
                held.append(_unpacked(links)[0])
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    yield totals()
                    held, size = [], 0
        if held:
            yield totals()

    counts = aligned.select("links").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("left", F.shiftright("pair", 32)), "pair-counts")
    # One row for each token of the vocabulary at most.
    most = F.broadcast(counts.groupBy("left").agg(F.max("n").alias("most")))
    return counts.join(most, "left").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_report(docs: DataFrame, tokenizer_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``, the counts of ``aligned_tokens``, the digest of its groups, and how common its links are.

    A pair of token ids counts in how many rows it is linked. ``count_sum`` adds these counts up over the
    row's links; ``n_best`` is how many of its links are the most common ones of their left token, ties
    included. Counts of the most frequent pairs, whose number is bounded, are sent to all tasks; the others are
    joined. An empty table has no rows.
    """
    aligned = stored(aligned_tokens(docs, tokenizer_path, piece_path, doc_id, text, digest=True), "aligned-tokens")
    counts = stored(pair_counts(aligned), "best-pairs")
    # No more than ``FREQUENT_PAIRS`` pairs can have more than this share of the sum of all counts.
    enough = (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT_PAIRS
    often = counts.where(F.col("n") > enough).toArrow()
    keys, n, best = (often.column(c).to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(keys)
    frequent = docs.sparkSession.sparkContext.broadcast((keys[order], n[order], best[order]))

    def looked_up(links: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys, pairs, times = frequent.value[0], *_unpacked(links)
        at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
        return pairs, times, at, keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = frequent.value
        for batch in batches:
            sums = []
            for links in batch.column(1).to_pylist():
                _, times, at, known = looked_up(links)
                sums.append((int(times[known] @ n[at[known]]), int(times[known] @ best[at[known]])))
            columns = [batch.column(0), *[pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]]
            yield pa.RecordBatch.from_arrays(columns, ["row", "count_sum", "n_best"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, links in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs, times, _, known = looked_up(links)
                if not known.all():
                    rare = ~known
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(rare.sum(), row)), pa.array(pairs[rare]), pa.array(times[rare])], ["row", "pair", "times"])

    links = aligned.select("row", "links")
    rare = links.mapInArrow(others, "row bigint, pair bigint, times bigint").join(counts.where(F.col("n") <= enough), "pair")
    rare = rare.select("row", (F.col("times") * F.col("n")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"))
    sums = links.mapInArrow(summed, "row bigint, count_sum bigint, n_best bigint").unionByName(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("groups").alias("groups_sha256")).join(sums, "row")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
