"""Near-duplicate detection by consistent weighted sampling over weighted word shingles.

1. Every text becomes the multiset of its five-word shingles, stored once as hashes.
2. Document frequencies give the shingle weights, and improved consistent weighted sampling draws samples
   that two texts share with a probability equal to their weighted Jaccard similarity. Texts with common
   shingles are also sampled with all weights at 1, so that near copies meet however many they are.
3. Samples are banded. Within a bucket of one band, every text is first compared with one leader, chosen anew
   for each bucket, so that large families of near copies come together at the cost of one comparison a text.
4. Where a bucket still holds several groups, the texts outside its largest group are compared with all texts of
   the bucket, block by block, so no pair that shares a bucket is passed over.
5. Pairs whose Jaccard similarity, plain or weighted, reaches the threshold are links; groups are their components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.components import connected_components
from siteledger.llm.common import map_texts, staged

SHINGLE_WORDS = 5
_BLOCK = 256  # texts on either side of a block of comparisons
_FREQUENCY_BITS = 16  # document frequencies are counted for groups of shingles with equal low bits
_FREQUENCY_MASK = (1 << _FREQUENCY_BITS) - 1
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the five-word shingles of a text in small letters, repeats included.

    A text of one to four words is a single shingle; one without words has none.
    """
    words = np.fromiter(map(crc32, (text or "").lower().encode().split()), np.uint64)
    if not len(words):
        return np.zeros(0, np.uint32)
    size = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        total += _mix(words[j : j + len(total)] + _ODD[j]) * _ODD[j]
    return np.sort((_mix(total) >> np.uint64(32)).astype(np.uint32))


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, all lowest bytes first and all highest last: the latter are mostly zero and compress away."""
    return np.diff(hashes, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """The hashes behind :func:`pack`, from an Arrow value."""
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


class WeightedSampler:
    """Draws consistent weighted samples of shingle multisets; equal for equal seeds everywhere."""

    def __init__(self, weights: np.ndarray, bands: int, rows: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weightings, self.bands, self.rows = (np.ones_like(weights), weights), bands, rows
        # Gamma(2, 1) draws at 4096 evenly spread quantiles, in random order, are looked up by hash bits.
        draws = np.sort(rng.gamma(2.0, 1.0, 4096 * 64)).reshape(4096, 64).mean(axis=1)
        self.scale = rng.permutation(draws).astype(np.float32)
        self.log_c = np.log(rng.permutation(draws)).astype(np.float32)
        self.seeds = rng.integers(1, 2**63, bands * rows, np.uint64)[:, None]

    def bands_of(self, hashes: np.ndarray) -> list[int]:
        """64-bit keys for a text's shingle hashes: one per band with plain counts, and one with weighted counts where it differs."""
        ids, counts = np.unique(hashes, return_counts=True)
        sizes = [counts * weights[ids & _FREQUENCY_MASK] for weights in self.weightings]
        log_sizes = np.log(sizes[:1] if np.array_equal(*sizes) else sizes).astype(np.float32)
        lowest = np.full((len(log_sizes), len(self.seeds)), np.inf, np.float32)
        samples = np.zeros(lowest.shape, np.uint64)
        every = np.arange(len(self.seeds))
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048].astype(np.uint64)
            h = _mix((part + np.uint64(1)) * self.seeds)
            r = self.scale[h & np.uint64(4095)]
            beta = ((h >> np.uint64(24)) & np.uint64(0xFFFFF)).astype(np.float32) * np.float32(2.0**-20)
            log_c = self.log_c[(h >> np.uint64(12)) & np.uint64(4095)]
            for log_w, low, sample in zip(log_sizes, lowest, samples):
                t = np.floor(log_w[at : at + 2048] / r + beta)
                log_a = log_c - r * (t - beta + 1)
                best = log_a.argmin(axis=1)
                value = log_a[every, best]
                better = value < low
                low[better] = value[better]
                drawn = part[best] << np.uint64(32) | t[every, best].astype(np.int64).astype(np.uint64) & np.uint64(0xFFFFFFFF)
                sample[better] = drawn[better]
        keys = _mix(samples ^ self.seeds[:, 0]).reshape(-1, self.bands, self.rows).sum(axis=2, dtype=np.uint64)
        return np.unique(_mix(keys)).view(np.int64).tolist()


def weighted_jaccard(a: np.ndarray, b: np.ndarray, *weightings: np.ndarray) -> float:
    """Weighted Jaccard similarity of two non-empty shingle multisets; the largest one if there are several weightings."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    found = []
    for weights in weightings:
        weigh = lambda ids, counts: float((weights[ids & _FREQUENCY_MASK] * counts).sum())
        shared = weigh(both, np.minimum(n[i], m[j]))
        found.append(shared / (weigh(x, n) + weigh(y, m) - shared))
    return max(found)


def _elements(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of some texts, each with its text's number, in order; a repeat within a text is an element of its own."""
    hashes = np.concatenate(texts).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    at = np.arange(len(hashes))
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))
    element = hashes << np.uint64(32) | (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    order = np.argsort(element, kind="stable")
    return element[order], text[order]


def similarities(a: list[np.ndarray], b: list[np.ndarray], *weightings: np.ndarray) -> np.ndarray:
    """:func:`weighted_jaccard` of all texts in ``a`` with all in ``b``, by matrix products over shared shingles."""
    weigh = lambda element, weights: weights[(element >> np.uint64(32)).astype(np.int64) & _FREQUENCY_MASK]
    (x, text_a), (y, text_b) = _elements(a), _elements(b)
    total = np.stack([np.bincount(text_a, weigh(x, w), len(a))[:, None] + np.bincount(text_b, weigh(y, w), len(b)) for w in weightings])
    common = np.intersect1d(x, y)
    shared = np.zeros(total.shape)
    for at in range(0, len(common), 4096):
        part = common[at : at + 4096]
        sides = []
        for element, text, size in ((x, text_a, len(a)), (y, text_b, len(b))):
            within = slice(np.searchsorted(element, part[0]), np.searchsorted(element, part[-1], "right"))
            column = np.searchsorted(part, element[within])
            real = part[column] == element[within]
            side = np.zeros((size, len(part)))
            side[text[within][real], column[real]] = 1
            sides.append(side)
        for k, weights in enumerate(weightings):
            shared[k] += (sides[0] * weigh(part, weights)) @ sides[1].T
    return (shared / (total - shared)).max(axis=0)


def _hash_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (equal for equal word sequences), ``hashes``; both NULL for texts without words."""

    def rows(texts):
        for text in texts:
            found = shingles(text)
            words = b" ".join((text or "").lower().encode().split())
            yield (blake2b(words, digest_size=16).digest(), pack(found)) if len(found) else (None, None)

    return map_texts(docs, rows, "digest binary, hashes binary")


def shingle_weights(hashed: DataFrame) -> np.ndarray:
    """Inverse document frequency by the low bits of a shingle's hash, over all documents.

    It is 1 for shingles in up to a tenth of the documents and falls with the logarithm to one half for the
    most common ones. Common passages so count less. Every task returns one count for each value of the low
    bits, whatever its number of rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_FREQUENCY_MASK + 2, np.int64)
        for batch in batches:
            for h in batch.column(0):
                seen[np.unique(unpack(h) & _FREQUENCY_MASK)] += 1
                seen[-1] += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(seen[some])], ["low_bits", "n"])

    per_task = hashed.where("hashes IS NOT NULL").select("hashes").mapInArrow(count, "low_bits int, n bigint")
    frequency = np.ones(_FREQUENCY_MASK + 2)
    for r in per_task.groupBy("low_bits").agg(F.sum("n").alias("n")).collect():
        frequency[r.low_bits] = r.n
    return np.clip(np.log10(frequency[-1] / frequency[:-1]), 0.5, 1.0)


def _links_between_groups(met: DataFrame, hashed: DataFrame, sampler: Broadcast, threshold: float) -> DataFrame:
    """Links that the comparison with leaders left out, as ``src`` and ``dst``, the labels of two groups.

    ``met`` has ``bucket``, ``doc_id`` and ``label`` (the group so far) of the texts that met a leader. In each
    bucket with several groups, the texts outside the largest one are open. Open texts and all texts are dealt
    to blocks, and every pair of blocks is one small group of rows, however large the bucket. Only links leave it.
    """
    spark = met.sparkSession
    sizes = met.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks_of = lambda n: F.ceil(n / _BLOCK)
    mixed = mixed.select("bucket", F.col("main.label").alias("main"), blocks_of(F.col("n")).alias("blocks"), blocks_of(F.col("n") - F.col("main.n")).alias("open_blocks"))

    own = lambda blocks: F.array(F.pmod(F.xxhash64("doc_id"), F.col(blocks)))
    every = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    rows = met.join(staged(spark, mixed, "mixed-buckets"), "bucket")
    deal = lambda df, is_open, i, j: df.select("bucket", "doc_id", "label", F.lit(is_open).alias("open"), i.alias("i"), j.alias("j"))
    dealt = deal(rows.where("label <> main"), True, own("open_blocks"), every("blocks")).union(deal(rows, False, every("open_blocks"), own("blocks")))
    dealt = staged(spark, dealt.withColumn("i", F.explode("i")).withColumn("j", F.explode("j")), "blocks")
    dealt_ids = staged(spark, dealt.select("doc_id").distinct(), "dealt-ids")  # so that only their texts are shuffled

    def compare(block: pa.Table) -> pa.Table:
        hashes = [unpack(h) for h in block["hashes"]]
        is_open, label = np.array(block["open"]), np.array(block["label"])
        a, b = np.flatnonzero(is_open), np.flatnonzero(~is_open)
        found = np.zeros((0, 2), np.int64)
        if len(a) and len(b):
            x, y = np.nonzero(similarities([hashes[i] for i in a], [hashes[i] for i in b], *sampler.value.weightings) >= threshold)
            found = np.unique(np.sort(np.stack([label[a[x]], label[b[y]]], axis=1), axis=1), axis=0)
            found = found[found[:, 0] < found[:, 1]]
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    texts = hashed.select("doc_id", "hashes").join(dealt_ids, "doc_id", "left_semi")
    with_hashes = dealt.join(texts, "doc_id")
    return with_hashes.groupBy("bucket", "i", "j").applyInArrow(compare, "src bigint, dst bigint")


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 4) -> DataFrame:
    """Groups near-duplicates: ``doc_id``, ``class_id``, ``class_size``, ``kept`` for every document.

    ``class_id`` is the smallest ``doc_id`` (a whole number, unique) of the group, and that document is kept.
    Two texts are near-duplicates if their Jaccard similarity reaches ``threshold``, with common shingles
    counted in full or less. With the default bands, a pair at the threshold shares a bucket with
    probability 0.998, one at 0.9 with 0.99999. Texts with equal words, apart from upper case and spacing, are always grouped. Texts without a
    word (NULL, empty, blank) stay alone. A NULL ``doc_id`` joins a group of equal words that has an id and is
    then not kept; otherwise it stays alone and is kept. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    hashed = staged(spark, _hash_texts(docs), "shingles")
    weights = shingle_weights(hashed)
    sampler = spark.sparkContext.broadcast(WeightedSampler(weights, bands, rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sampler.value.bands_of(unpack(h)) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    signed = hashed.where("hashes IS NOT NULL").mapInArrow(sign, "doc_id bigint, digest binary, bands array<bigint>")

    # Copies are compared once, through their first document.
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.any_value("bands").alias("bands"))
    copies = staged(spark, copies, "copies")
    buckets = copies.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    # The leader is the text whose id, with its bits flipped by the bucket's key, is smallest.
    flipped = F.col("doc_id").bitwiseXOR(F.col("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min(flipped).alias("m"), F.count(F.lit(1)).alias("n")).where("n > 1")
    leaders = staged(spark, leaders.select("bucket", F.col("m").bitwiseXOR(F.col("bucket")).alias("leader")), "leaders")
    met = staged(spark, buckets.join(leaders, "bucket").where("doc_id <> leader"), "met")
    # Two texts that lead each other's buckets are one pair.
    pairs = staged(spark, met.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct(), "pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weightings = sampler.value.weightings
        for batch in batches:
            x, y = batch.column(2), batch.column(3)
            similar = [weighted_jaccard(unpack(p), unpack(q), *weightings) >= threshold for p, q in zip(x, y)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    paired = staged(spark, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    texts = hashed.select("doc_id", "hashes").join(paired, "doc_id", "left_semi")
    # Both sides rename alike, so that Spark shuffles the texts once for both joins.
    full = pairs.join(texts.toDF("a", "hashes_a"), "a").join(texts.toDF("b", "hashes_b"), "b").select("a", "b", "hashes_a", "hashes_b")
    labels = connected_components(staged(spark, full.mapInArrow(verify, "src bigint, dst bigint"), "links"))

    met = met.join(labels, F.col("doc_id") == F.col("v"), "left").select("bucket", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    links = _links_between_groups(staged(spark, met, "met-groups"), hashed, sampler, threshold)
    merged = connected_components(staged(spark, links, "late-links")).toDF("group", "merged")

    grouped = copies.join(labels, F.col("first_id") == F.col("v"), "left").select("digest", "n", F.coalesce("label", "first_id").alias("group"))
    grouped = grouped.join(merged, "group", "left").select("digest", "n", F.coalesce("merged", "group").alias("label"))
    sizes = grouped.groupBy("label").agg(F.sum("n").alias("class_size"))
    grouped = staged(spark, grouped.join(sizes.where("class_size > 1"), "label").drop("n"), "classes")
    found = hashed.select("doc_id", "digest").join(grouped, "digest", "left")
    class_id = F.coalesce("label", "doc_id")
    return found.select("doc_id", class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))
