"""Token-id files: documents encoded, laid out as byte planes and compressed.

A data set of token ids is a folder of Parquet files whose rows are chunks of whole documents in
ascending order of their ids. A chunk's token ids are cut into blocks of a fixed number of ids; each
block is turned into its four byte planes (the lowest byte of all its ids, then the next, and so on),
and each plane is compressed with zstandard. High planes are all zeros and nearly vanish. The row also
holds the chunk's index: its place in the order, the ids of its documents and where each one ends.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalspark.session import new_folder

BLOCK_IDS = 1 << 14
CHUNK_IDS = 1 << 18
CACHED_PIECES = 800_000

CHUNK_SCHEMA = "part int, chunk int, n_ids bigint, doc_ids array<bigint>, doc_ends array<bigint>, planes array<binary>"

# A single space between two other characters: byte-level vocabularies never merge across it.
PIECE_GAP = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts as the tokenizer does, keeping the ids of pieces it has met before."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Keep the ids of pieces, each with a space before it; unknown ones are encoded as one text and cut apart."""
        if len(self.known) > CACHED_PIECES:
            self.older, self.known = self.known, {}
        self.known.update((p, self.older[p]) for p in pieces if p in self.older)
        new = [p for p in pieces if p not in self.known]
        if not new:
            return
        found = self.tokenizer.encode(" " + " ".join(new), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        begins, at, start = [begin for begin, _ in found.offsets], 0, 0
        for piece in new:
            start += len(piece) + 1
            end = bisect_left(begins, start, at)
            self.known[piece] = ids[4 * at : 4 * end]
            at = end

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.added and self.added.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        new = {p for p in rest if p not in self.known}
        if any(not p or p[0].isspace() or p[-1].isspace() for p in new) or first[-1:].isspace() or (rest and not first):
            first, *rest = PIECE_GAP.split(text)
            new = {p for p in rest if p not in self.known}
        if new:
            self._learn(new)
            if len(self.known) <= len(new):  # the cache was renewed
                self._learn(set(rest))
        known = self.known
        return self._ids(first) + b"".join([known[p] for p in rest])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """The encoder that all tasks of one Python worker use in turn, so that each starts with the pieces already met."""
    return Encoder(tokenizer_json)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Per block of ``BLOCK_IDS`` ids (the last may be shorter), its four compressed byte planes."""
    press = zstandard.ZstdCompressor(level=1)
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    blocks = (octets[at : at + BLOCK_IDS].T for at in range(0, len(ids), BLOCK_IDS))
    return [press.compress(plane.tobytes()) for block in blocks for plane in block]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor()
    octets = [np.frombuffer(expand.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(octets[k : k + 4], axis=1).view("<u4").ravel() for k in range(0, len(octets), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write the chunks to ``path`` in ascending order of ``doc_id``.

    A null or empty text has only ``end_id``, which closes every document. Repeated ids stay, each with
    its own tokens; rows with a null id come first. Memory holds one chunk: about ``CHUNK_IDS`` ids, or
    one document where that is longer.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        keys, ends, held, n = [], [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            columns = ([part], [chunk], [len(ids)], [list(keys)], [list(ends)], [to_planes(ids)])
            types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            names = ["part", "chunk", "n_ids", "doc_ids", "doc_ends", "planes"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(encoder.encode(body.as_py() or "") + end)
                n += len(held[-1]) // 4
                keys.append(key)
                ends.append(n)
                if n >= CHUNK_IDS:
                    yield row()
                    keys, ends, held, n, chunk = [], [], [], 0, chunk + 1
        if keys:
            yield row()

    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.parquet(path)


def chunk_starts(chunks: DataFrame) -> DataFrame:
    """``part``, ``chunk`` and ``start``: how many ids all earlier chunks hold.

    Totals per part are added up first, so the running sum over all parts sees one row for each.
    """
    index = chunks.select("part", "chunk", "n_ids")
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    return index.withColumn("within", within).join(before, "part").select("part", "chunk", (F.col("before") + F.col("within")).alias("start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, at = from_planes(r["planes"]), [0, *r["doc_ends"]]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at, at[1:])]
                n = len(sums)
                columns = (r["doc_ids"], [r["part"]] * n, [r["chunk"]] * n, at[:-1], np.diff(at), sums)
                types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "part", "chunk", "offset", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    schema = "doc_id bigint, part int, chunk int, offset bigint, n_tokens bigint, ids_crc32 bigint"
    read = chunks.mapInArrow(documents, schema)
    return read.join(chunk_starts(chunks), ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_and_read(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` under the shared folder, and read every document back from them."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json, end_id)
    return read_token_files(docs.sparkSession, path)
