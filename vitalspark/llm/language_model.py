"""Score texts with a unigram language model whose unseen words come from a subword lattice.

A vocabulary of word pieces, each with a probability, gives a word the sum over all ways to cut it into
pieces. That sum is a forward recursion over the word's letters, in logarithms. Words counted in the
training documents are one more way to write themselves: each count, less a discount, is the word's own
probability, and the lattice shares out what the discounts leave.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from vitalspark.llm.common import stored

START = "▁"
DISCOUNT = 0.75
SMOOTH = 0.1
FREQUENT = 5e-6  # at most 1 / FREQUENT words are this frequent, however large the corpus
COUNTED_WORDS = 300_000
END = b""


def piece_scores(model_path: str) -> dict[str, float]:
    """Natural-log probability of each piece of a sentencepiece vocabulary.

    A merge vocabulary scores its pieces by rank; by Zipf's law a piece's probability falls with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in pieces}
    if all(float(s).is_integer() for s in scores.values()):
        ranked = sorted(scores, key=lambda p: (-scores[p], p))
        scores = {p: -math.log(rank + 10) for rank, p in enumerate(ranked)}
    total = math.log(math.fsum(map(math.exp, scores.values())))
    return {p: s - total for p, s in scores.items()}


class Lattice:
    """Log probability of words over all their segmentations."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.rarest = min(scores.values(), default=0.0)

    def log_probability(self, word: str) -> float:
        """Natural logarithm; a letter that no piece covers costs the rarest piece and eight bits for each byte."""
        text, scores, longest = START + word, self.scores, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                forward[begin] + score
                for begin in range(max(0, end - longest), end)
                if (score := scores.get(text[begin:end])) is not None
            ]
            if text[end - 1] not in scores:
                ways.append(forward[-1] + self.rarest - len(text[end - 1].encode("utf-8", "replace")) * math.log(256))
            most = max(ways)
            forward.append(most + math.log(sum(math.exp(way - most) for way in ways)) if len(ways) > 1 else most)
        return forward[-1]


def _words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and the end, an empty word."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())  # held-out, training

    def rows() -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        train = [counts[1][w] for w in words]
        arrays = [pa.array(words, pa.binary()), pa.array(train, pa.int64()), pa.array([counts[0][w] + n for w, n in zip(words, train)], pa.int64())]
        for part in counts:
            part.clear()
        return pa.RecordBatch.from_arrays(arrays, ["word", "c", "n"])

    for batch in batches:
        for text, train in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[bool(train)].update(_words(text.as_py()))
            if len(counts[0]) + len(counts[1]) > COUNTED_WORDS:
                yield rows()
    yield rows()


def score_texts(docs: DataFrame, model_path: str, train: Column, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens, n_known, train_tokens, base_score`` and ``score``.

    The tokens of a text are its words and one end; a null text has only the end. ``train`` marks the rows
    to learn from. ``base_score`` is the log10 probability by smoothed counts alone, ``score`` that of the
    model. Existing columns of these names are replaced.

    Words are counted over all documents. The frequent ones, whose number is bounded, are scored where
    the texts are read; only the others are shuffled to their counts, so no word is a hot key there.
    """
    sums = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (text, *sums, "train_tokens")]
    # The other columns travel with the text, so that a row's number is never made twice.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *kept).alias("kept"))
    lattice = Lattice(piece_scores(model_path))
    counts = docs.select(text, train.alias("train")).mapInArrow(_count, "word binary, c bigint, n bigint")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [lattice.log_probability(w.decode("utf-8")) / math.log(10) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.float64())], ["word", "c", "n", "lattice"])

    summed = counts.groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n"))
    words = stored(summed.mapInArrow(weigh, "word binary, c bigint, n bigint, lattice double"), "words")
    total = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    trained, distinct, every = total
    base = F.log10((F.col("c") + SMOOTH) / (trained + SMOOTH * (distinct + 1)))
    own = F.greatest(F.col("c") - DISCOUNT, F.lit(0.0)) / max(trained, 1)
    left = DISCOUNT * distinct / trained if trained else 1.0
    # The greater of both parts is taken out of the sum, since a long word's lattice is below the smallest double.
    part = F.col("lattice") + math.log10(left)
    model = F.when(own > 0, F.log10(own) + F.log10(1 + F.pow(F.lit(10.0), F.least(F.lit(300.0), part - F.log10(own))))).otherwise(part)
    scored = words.select("word", "n", F.col("c").cast("boolean").cast("bigint").alias("known"), base.alias("base"), model.alias("model"))
    frequent = scored.where(F.col("n") >= max(1.0, FREQUENT * every)).drop("n")
    shared = docs.sparkSession.sparkContext.broadcast({bytes(r[0]): tuple(r[1:]) for r in frequent.collect()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = shared.value
        for batch in batches:
            found = []
            for place, (row, body) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                tokens = Counter(_words(body.as_py()))
                totals = [0, 0.0, 0.0]
                for word, n in tokens.items():
                    if (values := top.get(word)) is None:
                        found.append((None, row, word, n, 0, 0, 0.0, 0.0))
                    else:
                        totals = [s + n * v for s, v in zip(totals, values)]
                found.append((place, row, None, 0, tokens.total(), *totals))
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            for at in range(0, len(found), 200_000):
                places, *arrays = [pa.array(c, t) for c, t in zip(zip(*found[at : at + 200_000]), types)]
                yield pa.RecordBatch.from_arrays([batch.column(2).take(places), *arrays], names)

    schema = StructType([StructField("kept", rows.schema["kept"].dataType)])
    for name, kind in zip(["row", "word", "times", *sums], [LongType(), BinaryType(), LongType(), LongType(), LongType(), DoubleType(), DoubleType()]):
        schema.add(name, kind)
    names = schema.names
    parts = stored(rows.mapInArrow(read, schema), "scored-words")
    rare = parts.where("word IS NOT NULL").select("row", "word", "times").join(scored, "word").select(
        "row", F.lit(0).cast("bigint").alias("n_tokens"), *[(F.col("times") * F.col(c)).alias(name) for c, name in zip(("known", "base", "model"), sums[1:])]
    )
    rare = rare.groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in sums])
    whole = parts.where("word IS NULL").join(rare, "row", "left")
    return whole.select(
        *[F.col("kept").getField(c).alias(c) for c in kept],
        *[(F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))).alias(c) for c in sums],
        F.lit(trained).cast("bigint").alias("train_tokens"),
    )
