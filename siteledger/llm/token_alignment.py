"""Aligns two tokenizers on the same texts, and rates every pair of tokens by how many documents link it.

Both tokenizers cut the same bytes. In each batch, an as-of merge keyed by document finds the token of the
other side that covers a token's start. Both directions together are the overlaps: where two tokens share a
byte, one of them starts inside the other. Places where tokens of both sides end cut a text into groups.

Pair counts are taken over all documents. A table of frequent pairs, bounded in rows, goes to every task;
pairs outside it are joined. None of those is found in many documents, so no join key is hot.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteledger.llm.common import map_texts, staged
from siteledger.llm.token_counts import PRE_TOKEN

_LONG_GAP = re.compile(r"\s{2000}")
_B_BITS = 32  # a pair of ids is kept as one number: the first id above the second's 32 bits


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the rest follow from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAligner:
    """Encodes texts with a byte-level BPE vocabulary (side A) and a SentencePiece model (side B) and lines them up."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        self.exact = Tokenizer.from_file(byte_path)
        self.exact.encode_special_tokens = True  # their strings in a text are plain text
        self.exact.no_truncation()
        self.exact.no_padding()
        alphabet = _byte_alphabet()
        plain = {bytes(map(alphabet.__getitem__, t)): i for t, i in vocab.items() if t not in {x.content for x in self.exact.get_added_tokens_decoder().values()}}
        # Ids of a byte-level vocabulary are in merge order, so they serve as ranks for the faster encoder.
        self.quick = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN.pattern, mergeable_ranks=plain, special_tokens={})
        self.bytes_a = np.zeros(max(vocab.values()) + 1, np.int64)
        self.bytes_a[list(plain.values())] = [len(t) for t in plain]

        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        ids = range(self.model.get_piece_size())
        piece = self.model.id_to_piece
        self.pieces = [bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids]
        self.bytes_b = np.array([len(p) for p in self.pieces], np.int64)
        # What each token adds to the text of the groups: its id, and a sign for what follows.
        self.shown = [f"{i}{sign}" for i in range(len(self.bytes_a)) for sign in ",|"] + [f"{i}{sign}" for i in ids for sign in ",;"]

    def _encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where the bytes of either differ from a space and the text."""
        none = np.zeros(0, np.int64)
        a, b = [], []
        for text, second in zip(texts, self.model.encode([t or "" for t in texts], num_threads=1)):
            if text:
                spaced = " " + text
                # The faster encoder cannot take very long gaps.
                first = self.exact.encode(spaced, add_special_tokens=False).ids if _LONG_GAP.search(text) else self.quick.encode_to_numpy(spaced)
                raw = spaced.encode()
                if b"".join(map(self.pieces.__getitem__, second)) == raw and self.quick.decode_bytes(first) == raw:
                    a.append(np.asarray(first, np.int64))
                    b.append(np.array(second, np.int64))
                    continue
            a.append(none)
            b.append(none)
        return a, b

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: tokens of A and of B, groups, links, the groups as text, its linked id pairs and how often each is linked."""
        tokens = self._encode(texts)
        doc_a, doc_b = (np.repeat(np.arange(len(texts)), [len(x) for x in side]) for side in tokens)
        a, b = map(np.concatenate, tokens)
        end_a, end_b = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])  # texts lie one behind another

        starts_a = pd.DataFrame({"doc": doc_a, "at": end_a - self.bytes_a[a], "a": np.arange(len(a))})
        starts_b = pd.DataFrame({"doc": doc_b, "at": end_b - self.bytes_b[b], "b": np.arange(len(b))})
        covered_a = pd.merge_asof(starts_a, starts_b, on="at", by="doc")
        covered_b = pd.merge_asof(starts_b, starts_a, on="at", by="doc")
        covered_b = covered_b[starts_a["at"].to_numpy()[covered_b["a"]] < covered_b["at"]]  # equal starts are in the other half
        links = pd.concat([covered_a, covered_b])

        size_b = len(self.pieces)
        space = len(self.bytes_a) * size_b
        pairs, times = np.unique(links["doc"].to_numpy() * space + a[links["a"]] * size_b + b[links["b"]], return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * space)
        pairs = (pairs % space // size_b << _B_BITS) + pairs % size_b

        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last_a
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.bytes_a) + b) + last_b
        shown = list(map(self.shown.__getitem__, order.tolist()))

        count = lambda docs: np.bincount(docs, minlength=len(texts))
        n_a, n_b, n_links = count(doc_a), count(doc_b), count(links["doc"])
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(shown[e - n : e])[:-1] for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
        split = lambda values: [values[i:j] for i, j in zip(bounds, bounds[1:])]
        return list(zip(n_a, n_b, count(doc_a[last_a]), n_links, groups, split(pairs), split(times)))


@lru_cache(maxsize=2)
def _aligner(byte_path: str, piece_path: str) -> TokenAligner:
    return TokenAligner(byte_path, piece_path)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Tokens, groups and links of every whole text: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs``, ``times``.

    Side A encodes a space and the text with the byte-level vocabulary at ``byte_path``, side B the text with
    the SentencePiece model at ``piece_path``, which adds that space itself; special strings are plain text.
    ``groups`` is text such as ``5,8|7;9|2,4``: ids of A, a bar, ids of B, and a semicolon between groups.
    ``pairs`` are the linked id pairs (the id of A times 2^32 plus that of B), ``times`` how often each is
    linked. A text that is NULL or empty, or that either side does not give back byte for byte, has no
    tokens. Repeated rows are aligned alike, an empty table gives an empty result, other columns are
    ignored. Both paths must exist on every executor.
    """
    schema = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"
    return map_texts(docs, lambda texts: iter(_aligner(byte_path, piece_path).align(texts)), schema)


def rate_links(aligned: DataFrame, frequent: int = 500_000) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to the rows of :func:`align_tokens`, in place of ``pairs`` and ``times``.

    The count of a pair is the number of rows that link it. ``count_sum`` adds it up over a row's links,
    ``n_best`` counts the links whose pair has the highest count of all pairs with its A id, ties included.
    About ``frequent`` pairs at most are sent to every task. Other columns of the rows stay.
    """
    spark = aligned.sparkSession
    rows = staged(spark, aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts = staged(spark, counts.withColumn("a", F.shiftright("pair", _B_BITS)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = staged(spark, counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "rated-pairs")

    # Powers of two of the document count, at most 63 rows, tell from which count on a pair is frequent.
    powers = counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    cut, taken = 1 << 62, 0
    for r in powers:
        taken += r["count"]
        if taken > frequent:
            break
        cut = 1 << r.power
    known = counts.where(F.col("docs") >= cut).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "docs", "best")))

    @F.arrow_udf("n_best bigint, count_sum bigint, missed array<struct<pair: bigint, times: bigint>>")
    def look_up(listed: pa.Array, listed_times: pa.Array) -> pa.Array:
        pairs, docs, is_best = table.value
        pair, times = listed.flatten().to_numpy(), listed_times.flatten().to_numpy()
        at = np.searchsorted(pairs, pair)
        at[at == len(pairs)] = 0
        hit = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
        bounds = np.concatenate(([0], np.cumsum(listed.value_lengths().to_numpy())))

        def total(values: np.ndarray) -> np.ndarray:
            running = np.concatenate(([0], np.cumsum(values)))
            return running[bounds[1:]] - running[bounds[:-1]]

        found = np.zeros((2, len(pair)), np.int64)
        found[:, hit] = times[hit] * is_best[at[hit]], times[hit] * docs[at[hit]]
        missed = pa.StructArray.from_arrays([pa.array(pair[~hit]), pa.array(times[~hit])], ["pair", "times"])
        offsets = np.concatenate(([0], np.cumsum(total(~hit)))).astype(np.int32)
        return pa.StructArray.from_arrays([*map(pa.array, map(total, found)), pa.ListArray.from_arrays(offsets, missed)], ["n_best", "count_sum", "missed"])

    rated = rows.withColumn("_found", look_up("pairs", "times")).drop("pairs", "times")
    if taken <= frequent:
        return rated.select("*", "_found.n_best", "_found.count_sum").drop("_row", "_found")
    rated = staged(spark, rated, "rated-rows")
    rare = rated.select("_row", F.inline("_found.missed")).join(counts.where(F.col("docs") < cut), "pair").groupBy("_row")
    rare = rare.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("docs")).alias("_sum"))
    both = lambda known, rest: F.col(f"_found.{known}") + F.coalesce(rest, F.lit(0))
    return rated.join(rare, "_row", "left").withColumns({"n_best": both("n_best", "_best"), "count_sum": both("count_sum", "_sum")}).drop("_row", "_found", "_best", "_sum")
