"""Small document tables that the tests build, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns named like those that operators make, to show that they do not get in the way.
CLASHING = ("score", "kept", "digest", "size", "target", "label", "bucket", "hashes", "weight", "_id", "_source")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from ``(doc_id, text)``, ``(doc_id, text, lang)`` or ``(doc_id, text, lang, source)``."""
    full = [tuple(r) + (None,) * (4 - len(r)) + (len(r[1]) if r[1] else 0,) for r in rows]
    df = spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return df.withColumns({c: F.lit("x") for c in CLASHING})


def prose(rng: random.Random, words: int, syllables: str = "ba ke li mo nu ra se ti vo zu") -> str:
    """Invented sentences."""
    parts = syllables.split()
    out = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(out).capitalize() + "."


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
