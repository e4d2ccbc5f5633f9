"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the element-wise product of its three
letter vectors, each rotated by its position; a document bundles (adds) its trigrams; a language's
prototype bundles its training documents. A document gets the language whose prototype has the largest
cosine with it.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.common import class_sample, is_held_out, map_texts

UNDETERMINED = "und"
_SLOTS = 256  # letters share this many vectors; slot 0 is the gap between words


@lru_cache(maxsize=4)
def _letter_vectors(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter vectors rotated for the first, second and third place of a trigram."""
    base = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (_SLOTS, dimensions))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


class _Slots(dict):
    """Maps a code point to its letter slot, as ``str.translate`` asks for it."""

    def __missing__(self, code: int) -> int:
        letter = unicodedata.category(chr(code)).startswith("L")
        self[code] = slot = 1 + (ord(chr(code).lower()[0]) * 40503 >> 3) % (_SLOTS - 1) if letter else 0
        return slot


_SLOT_OF = _Slots()


def document_vector(text: str | None, dimensions: int) -> np.ndarray | None:
    """The bundled trigram vector of a whole text at unit length; None if it has no letter."""
    if not text:
        return None
    codes = np.frombuffer(text.translate(_SLOT_OF).encode("latin-1"), np.uint8)
    if not codes.any():
        return None
    codes = np.concatenate(([0], codes, [0])).astype(np.int32)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]  # one gap between words
    codes = np.concatenate((codes, [0])) if len(codes) < 3 else codes
    grams, counts = np.unique(codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:], return_counts=True)
    first, second, third = _letter_vectors(dimensions)
    total = np.zeros(dimensions, np.float32)
    for at in range(0, len(grams), 1024):
        g = grams[at : at + 1024]
        bound = first[g >> 16] * second[g >> 8 & 255] * third[g & 255]
        total += counts[at : at + 1024].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def train_profiles(docs: DataFrame, per_language: int = 400, dimensions: int = 1024) -> dict[str, np.ndarray]:
    """Language prototypes from about ``per_language`` whole texts of each language in ``lang``.

    Held-out documents and rows without a language are not learned from. The sample bounds what comes to
    the driver: one vector per sampled text.
    """
    sample = class_sample(docs.select("doc_id", "text", "lang").where(~is_held_out(F.col("doc_id"))), "lang", per_language)

    def vectors(texts):
        for text in texts:
            v = document_vector(text, dimensions)
            yield (None if v is None else v.tolist(),)

    labelled = sample.select(F.struct("doc_id", "lang").alias("row"), "text")
    sums: dict[str, np.ndarray] = {}
    for r in map_texts(labelled, vectors, "vector array<float>", key="row").select("row.lang", "vector").where("vector IS NOT NULL").collect():
        sums[r.lang] = sums.get(r.lang, 0) + np.asarray(r.vector, np.float64)
    return sums


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) for every whole text.

    ``und`` with score 0 where the text is NULL or has no letter, or nothing was learned. Equal cosines go
    to the language first in the alphabet. Repeated rows get equal answers; an empty table gives an empty
    result; other columns of ``docs`` are ignored.
    """
    names = sorted(profiles)
    table = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names], np.float32)

    def predict(texts):
        for text in texts:
            v = document_vector(text, table.shape[1]) if names else None
            if v is None:
                yield UNDETERMINED, 0.0
            else:
                cosines = table @ v
                best = int(cosines.argmax())
                yield names[best], min(1.0, max(0.0, float(cosines[best])))

    return map_texts(docs, predict, "lang_pred string, score double")
