"""Language identification with string kernels.

Two texts are as similar as the share of their byte n-grams (one to four bytes long) that both have:
a blended-spectrum presence kernel, normalised by the texts' numbers of n-grams. Ridge regression on
that kernel, one language against the rest, is fitted on a bounded sample through a few landmark
texts (the Nyström approximation). A batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import balanced_sample

SLOTS = 1 << 16
LONGEST = 4
BATCH = 64
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; number signs such as ½ or Ⅷ are none."""
    return any(map(str.isalpha, text))


def spectrum(text: str) -> np.ndarray:
    """Which of ``SLOTS`` hashed n-grams of one to ``LONGEST`` bytes occur in the lower-cased text."""
    octets = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    seen = np.zeros(SLOTS, bool)
    grams = octets
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = (grams[:-1] << np.uint32(8)) | octets[n - 1 :]
        seen[((grams + np.uint32(n)) * np.uint32(2654435769)) >> np.uint32(16)] = True
    return seen


def _unit(seen: np.ndarray) -> np.ndarray:
    """Presence rows as float vectors of length one, so that their products are the kernel."""
    rows = seen.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages: landmark texts times their ridge coefficients

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language and its score (0 to 1) per text; ``und`` and 0 for a text without a letter."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        for at in range(0, len(known), BATCH):
            part = known[at : at + BATCH]
            found = _unit(np.stack([spectrum(texts[i]) for i in part])) @ self.weights
            for i, best, score in zip(part, found.argmax(1), found.max(1)):
                names[i], scores[i] = self.languages[best], float(min(1.0, max(0.0, score)))
        return names, scores


def fit(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = 250, landmarks: int = 256, ridge: float = 1e-3,
) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language; unlabelled rows and texts without a letter don't count.

    The sample's n-gram presence bits, 8 KB for each text of any length, are all that reaches the driver.
    Without any labelled text the model knows no language and answers ``und``.
    """

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(spectrum(t)).tobytes() if t and has_letter(t) else None)

    sample = balanced_sample(docs.select(doc_id, text, lang), doc_id, lang, per_language)
    rows = sorted((r[0], bytes(r[1])) for r in sample.select(lang, bits(text)).collect() if r[1] is not None)
    languages = sorted({r[0] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    unpack = lambda part: _unit(np.stack([np.unpackbits(np.frombuffer(b, np.uint8)) for _, b in part]))
    marks = unpack([rows[i] for i in np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)])
    kernel = np.concatenate([unpack(rows[i : i + BATCH]) @ marks.T for i in range(0, len(rows), BATCH)]).astype(float)
    among = (marks @ marks.T).astype(float)
    wanted = np.array([[label == name for name in languages] for label, _ in rows], float)
    left = kernel.T @ kernel + ridge * len(rows) * among + 1e-6 * np.eye(len(marks))
    return LanguageModel(languages, (marks.T @ np.linalg.solve(left, kernel.T @ wanted)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from each whole text alone; existing columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            names, scores = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.withColumn("_found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
