"""Quality classifier: nearest-neighbour voting among labelled latent-semantic vectors.

A document is a bag of writing-style terms: the shape of each word (capitals, small letters, digits,
punctuation) and repetition of the word before it. Weighted term vectors of the labelled sample give a
truncated singular value decomposition; its leading directions are the latent space. Every document is
compared by cosine with every labelled vector, in blocks, and the nearest ones vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.common import is_held_out, map_texts, unit_hash

_RUNS = ((re.compile(r"[0-9]+"), "0"), (re.compile(r"[^\W\d_]{2,}"), lambda m: "AA" if m[0].isupper() else "aa" if m[0].islower() else "Aa"), (re.compile(r"([^\w\s])\1+"), r"\1\1"))
REPEATED = "=before"


_LONG = 64


def word_shape(word: str) -> str:
    """A word with its runs of digits, letters and signs shortened."""
    for pattern, new in _RUNS:
        word = pattern.sub(new, word)
    return word


class _Shapes(dict):
    """Remembers the shape of the words of up to 64 characters seen by this worker, up to a bound."""

    def __missing__(self, word: str) -> str:
        shape = word_shape(word)
        if len(self) > 300_000:
            self.clear()
        self[word] = shape
        return shape


_SHAPE_OF = _Shapes()


def style_terms(text: str | None) -> Counter:
    """How often each style term occurs in the whole text. A word of over 64 characters counts by the pieces of its shape."""
    words = (text or "").split()
    long = [w for w in words if len(w) > _LONG]
    terms = Counter(map(_SHAPE_OF.__getitem__, [w for w in words if len(w) <= _LONG] if long else words))
    for word in long:
        terms.update(re.findall(".{1,8}", word_shape(word)))
    again = sum(map(str.__eq__, words, words[1:]))
    if again:
        terms[REPEATED] = 4 * again
    return terms


@dataclass
class QualityModel:
    """Labelled vectors in latent space. Everything in it is bounded by the training sample."""

    terms: dict[str, int]
    idf: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, counts: list[Counter]) -> np.ndarray:
        """Unit vectors of some documents in latent space; zero where no term is known."""
        x = np.zeros((len(counts), len(self.terms)), np.float32)
        for i, c in enumerate(counts):
            total = sum(c.values())
            for term, n in c.items():
                if (j := self.terms.get(term)) is not None:
                    x[i, j] = np.sqrt(n / total)
        z = (x * self.idf) @ self.directions
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)

    def score(self, counts: list[Counter]) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by squared cosine."""
        cosines = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 2 + 1e-6
        share = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(cosines.any(axis=1), share, self.labels.mean())  # nothing is near a text without known terms


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, vocabulary: int = 1000, dimensions: int = 32, neighbours: int = 15) -> QualityModel | None:
    """Learns from about ``sample`` labelled documents outside the held-out quarter; None if there is none.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 not; other values and NULL are left out).
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), "quality")
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(unit_hash(F.col("_id"), F.lit(5)) < share)  # bounded by ``sample``, hence the broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = rows.select(F.struct("doc_id", "quality").alias("row"), "text")

    def bags_of(texts):
        for text in texts:
            found = style_terms(text)
            yield list(found), list(found.values())

    counted = map_texts(rows, bags_of, "terms array<string>, counts array<int>", key="row")
    found = sorted(counted.select("row.*", "terms", "counts").collect(), key=lambda r: r.doc_id)
    if not found:
        return None
    bags = [Counter(dict(zip(r.terms, r.counts))) for r in found]
    seen = Counter(t for b in bags for t in b)
    terms = {t: j for j, (t, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:vocabulary])}
    idf = np.array([1 + np.log(len(bags) / seen[t]) for t in terms], np.float32)
    model = QualityModel(terms, idf, np.eye(len(terms), dtype=np.float32), np.zeros((0, 0)), np.array([r.quality for r in found], np.float32), neighbours)
    if terms:
        x = model.place(bags)
        _, right = np.linalg.eigh(x.T @ x)  # right singular vectors of x, weakest first
        model.directions = np.ascontiguousarray(right[:, ::-1][:, :dimensions])
    model.vectors = model.place(bags)
    return model


def quality_score(model: QualityModel | None) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1. It needs no shuffle and leaves other columns in the JVM.

    NULL and empty texts have no terms and get the share of good documents in the sample. Without any labelled document nothing speaks against a text, and the score is 1.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(1.0, texts.index)
        parts = [model.score([style_terms(t) for t in texts.iloc[at : at + 256]]) for at in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], texts.index, float)

    return score


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from ``threshold`` on) for every document; see :func:`quality_score`.

    Repeated rows get equal scores; an empty table gives an empty result; other columns are ignored.
    """
    scored = docs.select("doc_id", quality_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
