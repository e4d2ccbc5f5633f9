"""Token counts of a byte-level BPE tokenizer, by looking up the lengths of pre-tokens.

BPE never merges across pre-tokens, so a text has as many tokens as its pre-tokens have in sum. Their
lengths come from two tiers on the map side: a broadcast table of frequent pre-tokens, and a cache in each
Python worker for the rest, filled by encoding each miss once. No pre-token is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteledger.llm.common import map_texts, unit_hash

# The split rule of byte-level BPE vocabularies: contractions, letters, numbers, other signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CACHED = 400_000


class _Counter:
    """Counts tokens in one Python worker."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as f:
            rules = json.load(f)
        split = rules["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or rules["normalizer"]:
            raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [regex.escape(t["content"]) for t in rules["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.cache: dict[str, int] = {}

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)]

    def split(self, text: str | None) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many special tokens stand between them."""
        if not text:
            return [], 0
        if self.special is None or not self.special.search(text):
            return PRE_TOKEN.findall(text), 0
        parts = self.special.split(text)
        return [t for p in parts for t in PRE_TOKEN.findall(p)], len(parts) - 1

    def count(self, texts: list[str | None], frequent: dict[str, int]) -> list[int]:
        cache, split = self.cache, [self.split(t) for t in texts]
        missing = list({t for tokens, _ in split for t in tokens if t not in frequent and t not in cache})
        if len(cache) + len(missing) > _CACHED:
            cache.clear()
            missing = list({t for tokens, _ in split for t in tokens if t not in frequent})
        cache.update(zip(missing, self.lengths(missing)))
        return [extra + sum(frequent.get(t) or cache[t] for t in tokens) for tokens, extra in split]


@lru_cache(maxsize=2)
def _counter(tokenizer_path: str) -> _Counter:
    return _Counter(tokenizer_path)


def frequent_lengths(docs: DataFrame, tokenizer_path: str, sample: int = 1000, entries: int = 30_000) -> dict[str, int]:
    """Token lengths of the most frequent pre-tokens of about ``sample`` whole documents.

    It only saves work: the counts are the same with any table, also an empty one.
    """
    share = min(1.0, sample / max(1, docs.count()))
    some = docs.where(unit_hash(F.col("doc_id"), F.lit(3)) < share)

    def seen(texts):
        for text in texts:
            top = Counter(_counter(tokenizer_path).split(text)[0])
            yield list(top), list(top.values())

    total: Counter = Counter()
    for r in map_texts(some, seen, "tokens array<string>, counts array<int>").toLocalIterator():
        total.update(dict(zip(r.tokens, r.counts)))
    top = [t for t, n in total.most_common(entries) if n > 1]
    return dict(zip(top, _counter(tokenizer_path).lengths(top)))


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent: dict[str, int] | None = None, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` for every whole text.

    Counts are those of the tokenizers library without begin, end or other added tokens; the special
    strings of the vocabulary inside a text count as one token, as the library takes them. NULL and empty
    texts have no bytes and no tokens. Repeated rows count alike, an empty table gives an empty result,
    other columns are ignored. ``tokenizer_path`` must exist on every executor; ``frequent`` comes from
    :func:`frequent_lengths`.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent or {})

    def rows(texts):
        counts = _counter(tokenizer_path).count(texts, table.value)
        return ((len(t.encode()) if t else 0, n) for t, n in zip(texts, counts))

    counted = map_texts(docs, rows, "n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
