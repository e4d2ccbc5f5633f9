"""Exact top-k search by inner product: every query against every vector, term by term.

A vector is read as a sparse row: its non-zero components are weighted terms. A slice of vectors becomes one
posting list for each component; a query scatters its weights over these lists into a dense array of scores.
The best of each partition are selected, then merged. Queries go out in blocks of bounded size; each block
takes one pass over the vectors, which are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.common import staged

_SLICE = 4096  # vectors scored at a time
_LARGEST = 1 << 24  # of a scaled component, so that the sum over thousands of products fits a 64-bit number


def scaled_vectors(rows: DataFrame, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``terms``, the vectors with each component x turned into floor(``scale`` * x).

    Rows whose id or vector is NULL are left out, as are those with a component that is NULL, not finite, or
    larger than 2^24 once scaled. An empty vector scores 0 with every other.
    """
    terms = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)))  # false for NaN too
    return rows.where(F.col(key).isNotNull() & usable).select(F.col(key).alias("vec_id"), terms.alias("terms"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class _Best:
    """The ``k`` best candidates of each query so far; of equal scores, the smaller ids."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.terms = [np.flatnonzero(q) for q in queries]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, columns = ids[order], np.ascontiguousarray(vectors[order].T)
        lists = [np.flatnonzero(c) for c in columns]
        # A component that all vectors have needs no list of places.
        postings = [(slice(None), c) if len(at) == len(ids) else (at, c[at]) for at, c in zip(lists, columns)]
        for i, (query, own, terms) in enumerate(zip(self.queries, self.ids, self.terms)):
            scores = np.zeros(len(ids), np.int64)
            for t in terms[terms < len(postings)]:
                at, weights = postings[t]
                scores[at] += query[t] * weights
            first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
            if last > first:
                scores, others = np.delete(scores, slice(first, last)), np.delete(ids, slice(first, last))
            else:
                others = ids
            self.found[i] = self._top(np.concatenate((self.found[i][0], scores)), np.concatenate((self.found[i][1], others)))

    def _top(self, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(scores) > self.k:
            least = np.partition(scores, -self.k)[-self.k]
            above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            chosen = np.concatenate((above, equal[np.argsort(ids[equal], kind="stable")][: self.k - len(above)]))
            scores, ids = scores[chosen], ids[chosen]
        return scores, ids


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 50_000) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``terms`` (see :func:`scaled_vectors`). Candidates are all rows with
    another id than the query's; of equal scores the smaller id comes first. Vectors may differ in length;
    a component that one of them lacks counts as zero. Repeated candidates are listed each; of queries with
    one id, only the one with the smallest vector is answered. No queries or no candidates give an empty
    result. A task gets at most about ``block`` queries at a time and keeps ``k`` rows for each.
    """
    spark = vectors.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("terms").alias("terms"))
    queries = staged(spark, queries, "search-queries")
    blocks = max(1, math.ceil(queries.count() / block))
    found = None
    for i in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), _matrix(part["terms"].combine_chunks())))

        def score(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, terms = sent.value
            best = _Best(terms, ids, k)
            for batch in batches:
                for at in range(0, batch.num_rows, _SLICE):
                    rows = batch.slice(at, _SLICE)
                    best.add(rows.column(0).to_numpy(), _matrix(rows.column(1)))
            sizes = [len(s) for s, _ in best.found]
            if sum(sizes):
                scores, others = map(np.concatenate, zip(*best.found))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (np.repeat(ids, sizes), others, scores))), ["query_id", "vec_id", "score"])

        scored = vectors.select("vec_id", "terms").mapInArrow(score, "query_id bigint, vec_id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        top = scored.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        if blocks > 1:  # one block's scores are merged before the next is sent
            top = staged(spark, top, "search-block")
            sent.unpersist()
        found = top if found is None else found.union(top)
    return found
