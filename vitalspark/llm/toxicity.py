"""Toxicity scores from a learned lexicon, found also where terms are misspelled or inflected.

The lexicon is learned from labelled documents: word beginnings that toxic documents have and clean ones
don't. It is kept as a trie. A word is read letter by letter by the product of the trie with a
Levenshtein automaton, whose states are pairs of a trie node and the edits spent so far; the states
met are remembered, so that most words are rejected after two or three table lookups. Each hit is
weighed by the words around it: more hits nearby raise it, quotation marks around it lower it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import balanced_sample, stored

SHORTEST = 4
WINDOW = 8
CACHED_WORDS = 400_000
EDGE = ".,;:!?()[]{}<>*_~/\\|-\"'“”„«»‘’‹›`"
QUOTES = set("\"“”„«»‘’‹›`")


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 6 else 1 if len(term) < 10 else 2


class Lexicon:
    """Terms with the weight of a hit by number of edits: ``{term: [exact, one edit, two edits]}``.

    A word hits a term exactly if it begins with it, whatever ending follows. With edits, the whole word
    must be within ``allowed_edits`` of the term.
    """

    def __init__(self, terms: dict[str, list[float]]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.reach = [0]  # the most edits that any term below a node allows
        for term in sorted(terms):
            node = 0
            for letter in term:
                self.reach[node] = max(self.reach[node], allowed_edits(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][letter]
            self.reach[node] = max(self.reach[node], allowed_edits(term))
            self.ends[node] = term
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})
        self.known: dict[str, tuple[str, int] | None] = {}

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a state, after adding the terms' letters that the word may leave out."""
        todo = list(pairs)
        for node, edits in todo:
            for child in self.children[node].values():
                if edits < self.reach[child] and (child, edits + 1) not in pairs:
                    pairs.add((child, edits + 1))
                    todo.append((child, edits + 1))
        least: dict[int, int] = {}
        for node, edits in pairs:
            least[node] = min(edits, least.get(node, edits))
        key = frozenset(least.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            for own, child in self.children[node].items():
                if own == letter:
                    after.add((child, edits))
                elif edits < self.reach[child]:
                    after.add((child, edits + 1))
            if edits < self.reach[node]:
                after.add((node, edits + 1))
        self.steps[state][letter] = found = self._state(after)
        return found

    def look_up(self, word: str) -> tuple[str, int] | None:
        """The term that a lower-case word hits, with its edits: the fewest, then the longest term."""
        state, hits, node = self.start, [], 0
        for letter in word:
            if node is not None and (node := self.children[node].get(letter)) in self.ends:
                hits.append((0, -len(self.ends[node]), self.ends[node]))
            state = found if (found := self.steps[state].get(letter)) is not None else self._step(state, letter)
            if not self.members[state]:
                break
        for at, edits in self.members[state]:
            if at in self.ends and 0 < edits <= allowed_edits(self.ends[at]):
                hits.append((edits, -len(self.ends[at]), self.ends[at]))
        return (min(hits)[2], min(hits)[0]) if hits else None

    def hits(self, words: list[str]) -> list[tuple[int, str, int]]:
        """Place, term and edits of each word that hits one."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.look_up(word.strip(EDGE).lower())
        return [(i, *found) for i, word in enumerate(words) if (found := known[word])]

    def score(self, text: str | None) -> float:
        """0 to 1: the chance that at least one hit is abuse, with each hit weighed by its context."""
        words = (text or "").split()
        clean, hits = 1.0, self.hits(words) if self.terms else []
        places = [i for i, _, _ in hits]
        for i, term, edits in hits:
            weight = self.terms[term][edits]
            near = bisect_right(places, i + WINDOW) - bisect_left(places, i - WINDOW) - 1
            around = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
            quoted = any(w[0] in QUOTES for w in around[0]) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in around[1])
            clean *= 1 - min(0.99, weight * (1 + 0.1 * near) * (0.4 if quoted and not near else 1))
        return 1 - clean


def _beginnings(text: str | None) -> set[str]:
    words = {w.strip(EDGE).lower() for w in (text or "").split()}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), 24) + 1)}


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that have a word beginning, per batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(_beginnings(text))
        rows = [(term, n, counts[0][term]) for term, n in counts[1].items()]
        rows += [(term, 0, n) for term, n in counts[0].items() if term not in counts[1]]
        for at in range(0, len(rows), 100_000):
            terms, toxic, clean = zip(*rows[at : at + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["term", "toxic", "clean"])


def _sketch(text: str | None) -> str:
    """The lowest hash of the text's five-word runs, which copies with small changes mostly share."""
    words = (text or "").split()
    return str(min(zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))))


def _choose(docs: list[set[str]], least: int) -> list[str]:
    """The terms that make documents toxic, from the terms of each toxic document.

    First those in a hundredth of all documents (ten at least), then, again and again, the one that most
    documents without a chosen term have, down to ``least``. A beginning is lengthened as long as nine
    tenths of its documents stay. Words that only occur beside the chosen ones add nothing.
    """

    def full(term: str, having: dict[str, set[int]]) -> str:
        longer = [t for t in having if t.startswith(term) and len(having[t]) >= 0.9 * len(having[term])]
        return max(longer, key=lambda t: (len(t), t))

    having = defaultdict(set)
    for i, terms in enumerate(docs):
        for term in terms:
            having[term].add(i)
    common = {t: ids for t, ids in having.items() if len(ids) >= max(10, len(docs) / 100)}
    chosen: list[str] = []
    for term in sorted(common):  # a beginning comes before what it begins
        if not any(term.startswith(c) or c.startswith(term) for c in chosen):
            chosen.append(full(term, common))
    closed = set().union(*(having[t] for t in chosen)) if chosen else set()
    while True:
        having = {t: left for t, ids in having.items() if len(left := ids - closed) >= least}
        if not having:
            return chosen
        term = full(min(having, key=lambda t: (-len(having[t]), t)), having)
        chosen.append(term)
        closed = having[term]


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    per_label: int = 3000, least: int = 2,
) -> Lexicon:
    """Learn the lexicon from about ``per_label`` toxic and as many clean documents.

    A term needs ``least`` toxic documents that no other term explains, and at least twenty times its
    share of clean ones. Labels other than 0 and 1 and documents without a label don't count. The driver
    gets the terms of the sampled toxic documents that pass that test, no texts. Without toxic documents the lexicon is empty.
    """
    marked = labels.where(F.col(toxic).isin(0, 1)).select(doc_id, F.col(toxic).cast("int").alias("_toxic"))
    chosen = balanced_sample(marked, doc_id, "_toxic", per_label)
    sample = stored(docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(F.col(text).alias("text"), "_toxic"), "toxicity-sample")
    sizes = {r[0]: r[1] for r in sample.groupBy("_toxic").count().collect()}
    if not sizes.get(1):
        return Lexicon({})
    ratio = sizes[1] / max(sizes.get(0, 0), 1)
    terms = (
        sample.mapInArrow(_count_beginnings, "term string, toxic bigint, clean bigint").groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= 20 * ratio * F.col("clean")))
    )
    known = sample.sparkSession.sparkContext.broadcast({r.term for r in terms.collect()})

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [_sketch(t), *sorted(_beginnings(t) & known.value)])

    toxic_docs = {r[0][0]: set(r[0][1:]) for r in sample.where("_toxic = 1").select(found("text").alias("terms")).orderBy("terms").collect()}
    draft = Lexicon({term: [1.0] * 3 for term in _choose(list(toxic_docs.values()), least)})

    @F.pandas_udf("array<string>")
    def hits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({f"{edits}{term}" for _, term, edits in draft.hits((t or "").split())}))

    seen = defaultdict(lambda: [0, 0])
    for key, label, n in sample.select(F.explode(hits("text")).alias("hit"), "_toxic").groupBy("hit", "_toxic").count().collect():
        seen[key][label] = n
    # A term's hits are judged by what the sample shows of them, and, where it shows few, by all terms' hits
    # with as many edits.
    chance = lambda bad, clean, prior: (bad + prior) / (bad + 1 + 10 * clean * ratio)
    pooled = [chance(*(sum(n[i] for key, n in seen.items() if key[0] == str(e)) for i in (1, 0)), 0.8) for e in range(3)]
    weights = {
        term: [chance(*reversed(seen[f"{e}{term}"]), max(pooled[e], 0.9) if e == 0 else pooled[e]) for e in range(3)] for term in draft.terms
    }
    return Lexicon(weights)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with each whole text's score (0 to 1) in ``out``, which replaces a column of that name; 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon.terms)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Lexicon(shared.value)
        for texts in parts:
            yield texts.map(own.score).astype(float)

    return docs.withColumn(out, score(F.col(text)))
