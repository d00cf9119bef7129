"""Find passages of benchmark items in documents, exact or edited.

By the q-gram lemma, a text within ``k`` edits of an item of length ``L`` shares at least
``L - q + 1 - k * q`` of its q-grams, on diagonals (place in the document less place in the item) that
spread over at most ``k``. Shared q-grams are therefore counted in bands of diagonals that overlap by
``k``; only regions that reach the bound are aligned, in a band around their diagonals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

Q = 8
EDIT_SHARE = 0.08
FLAG_BITS = 22
TEXT_BYTES = 1 << 21
ITEM_BYTES = 1 << 23
PAIRS_AT_ONCE = 1 << 19

# Each byte as it is compared: A-Z lower-cased, ASCII punctuation and white space as a space.
FOLDED = np.array(
    [ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)], np.uint8
)

MATCH_SCHEMA = "doc_id bigint, item_id bigint, begin bigint, end bigint, edits int"


def folded(text: str) -> np.ndarray:
    """The text's UTF-8 bytes with case, punctuation and runs of white space evened out."""
    octets = FOLDED[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    space = octets == 32
    octets = octets[~(space & np.concatenate([[True], space[:-1]]))]
    return octets[:-1] if len(octets) and octets[-1] == 32 else octets


def grams(octets: np.ndarray) -> np.ndarray:
    """The eight-byte grams of a byte array as 64-bit integers, one for each start."""
    if len(octets) < Q:
        return np.zeros(0, np.uint64)
    two = octets[:-1].astype(np.uint64) | (octets[1:].astype(np.uint64) << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    return four[:-4] | (four[4:] << np.uint64(32))


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FLAG_BITS)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """The part of ``text`` nearest to ``item``: its begin, end and edit distance, or None beyond ``most`` edits.

    Only the diagonals ``low`` to ``high`` (place in the text less place in the item) are filled, so memory and
    time for an item byte grow with the edits allowed, not with the item or the text.
    """
    width = high - low + 1
    begin, end = max(0, low), min(len(text), high + len(item))
    if (at := text[begin:end].tobytes().find(item.tobytes())) >= 0:
        return begin + at, begin + at + len(item), 0
    # Places outside the text match no byte: they cost an edit, as leaving out the item's byte does.
    beside = np.full(len(item) + width, -1, np.int16)
    beside[begin - low : end - low] = text[begin:end]
    steps, scale = np.arange(width), width + 1
    cost, first = np.zeros(width, np.int64), steps
    for i, byte in enumerate(item):
        change, source = cost + (beside[i : i + width] != byte), first
        left_out = np.append(cost[1:] + 1, len(item) + 1)
        fewer = left_out < change
        change, source = np.where(fewer, left_out, change), np.where(fewer, np.append(first[1:], 0), source)
        # An inserted text byte costs one more than its left neighbour: a running minimum along the row.
        best = np.minimum.accumulate((change - steps) * scale + source)
        cost, first = best // scale + steps, best % scale
        if cost.min() > most:
            return None
    last = int(cost.argmin())
    return max(0, low + int(first[last])), min(len(text), low + last + len(item)), int(cost[last])


class Items:
    """The q-gram index of a block of benchmark items."""

    def __init__(self, rows: list[tuple[int, str]]):
        found = [(key, folded(text)) for key, text in rows]
        self.ids = [key for key, octets in found if len(octets) >= Q]
        self.texts = [octets for _, octets in found if len(octets) >= Q]
        self.edits = np.array([min(int(EDIT_SHARE * len(t)), (len(t) - Q) // Q) for t in self.texts], np.int64)
        self.needed = np.array([len(t) - Q + 1 - k * Q for t, k in zip(self.texts, self.edits)], np.int64)
        codes = [grams(t) for t in self.texts]
        flat = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(flat, kind="stable")
        self.codes, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(c)) for c in codes]])[order]
        self.flags = np.zeros(1 << FLAG_BITS, bool)
        self.flags[_slots(self.codes)] = True

    def _shared(self, at: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of an item and a band of diagonals, and how many q-grams the text shares with the item there.

        ``at`` are places in the text, ``row`` the q-grams found there. Pairs of places are counted in pieces, so
        that a q-gram repeated in both texts doesn't need memory for all of them at once.
        """
        times, keys, counts = self.times[row], [], []
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(times) // PAIRS_AT_ONCE)) + 1):
            n = times[part]
            of = np.repeat(self.first[row[part]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item, diagonal = self.item[of], np.repeat(at[part], n) - self.place[of]
            step = self.edits[item] + 1
            band = (diagonal + length + len(self.flags)) // step  # positive; a region spreads over two steps at most
            key = item * (1 << 42) + band
            found = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            keys.append(found[0])
            counts.append(found[1])
        every, place = np.unique(np.concatenate(keys), return_inverse=True)
        return every, np.bincount(place, np.concatenate(counts)).astype(np.int64)

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, begin and end (in bytes of the folded text) and edits, the best region of each item found."""
        octets = folded(text)
        codes = grams(octets)
        at = np.flatnonzero(self.flags[_slots(codes)])
        row = np.minimum(np.searchsorted(self.codes, codes[at]), max(len(self.codes) - 1, 0))
        same = self.codes[row] == codes[at] if len(at) else np.zeros(0, bool)
        at, row = at[same], row[same]
        if not len(at):
            return []
        keys, counts = self._shared(at, row, len(octets))
        best: dict[int, tuple[int, int, int, int]] = {}
        for k in np.flatnonzero(counts >= self.needed[keys >> 42]):
            i, low = int(keys[k] >> 42), int(keys[k] & ((1 << 42) - 1))
            width, most = int(self.edits[i]) + 1, int(self.edits[i])
            start = low * width - len(octets) - len(self.flags)
            if found := align(self.texts[i], octets, start - most, start + 2 * width - 1 + most, most):
                hit = (found[2], found[0], found[1], self.ids[i])
                best[i] = min(best.get(i, hit), hit)
        return [(key, begin, end, edits) for edits, begin, end, key in best.values()]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``ITEM_BYTES`` of text, one item at least."""
    block, size = [], 0
    for key, body in benchmark.select(F.col(item_id).cast("bigint"), text).where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(body) > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((key, body))
        size += len(body)
    if block:
        yield block


def find_items(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id, item_id, begin, end, edits``.

    Whole texts are searched for whole items with up to ``EDIT_SHARE`` of their length in edits; case,
    punctuation and the amount of white space don't count. Null and empty texts, and items of fewer than
    eight bytes, match nothing. Repeated rows give repeated matches. The items are broadcast in blocks of a fixed size,
    each of which is searched for in all documents.
    """
    result = None
    for rows in _blocks(benchmark, item_id, text):
        shared = docs.sparkSession.sparkContext.broadcast(Items(rows))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found += [(key, *m) for m in shared.value.matches(body.as_py() or "")]
                columns = list(zip(*found)) or [[]] * 5
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "begin", "end", "edits"])

        part = docs.select(F.col(doc_id).cast("bigint"), text).mapInArrow(search, MATCH_SCHEMA)
        result = part if result is None else result.unionAll(part)
    return docs.sparkSession.createDataFrame([], MATCH_SCHEMA) if result is None else result


def _holds_none(items: Broadcast) -> Callable[[Column], Column]:
    """A function of texts: whether none of the ``items`` is found."""

    @F.pandas_udf(BooleanType())
    def holds_none(texts: pd.Series) -> pd.Series:
        return pd.Series([not items.value.matches(t) for t in texts], dtype=bool)

    return holds_none


def without_items(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found. Each row is judged by its own text, whatever its id."""
    for rows in _blocks(benchmark, item_id, text):
        docs = docs.where(_holds_none(docs.sparkSession.sparkContext.broadcast(Items(rows)))(F.coalesce(text, F.lit(""))))
    return docs
