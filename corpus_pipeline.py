"""From raw documents to encoded training data, in five stages that each write their result.

Every stage takes the session, the documents left by the stage before it and the folder of input tables. A
stage that was written is not repeated when a later one fails.

``doc_id`` may repeat or be NULL. The first stage gives each row a key of its own, written with its result, by
which the later stages tell rows apart; the mix, which repeats rows, replaces it by each copy's ``position`` in
training. The result is sorted by position. The key is recognised by a mark in its column's metadata, so an input
column of the same name does no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.common import staged
from siteledger.llm.curriculum import mixed_documents
from siteledger.llm.digest_index import DigestIndex
from siteledger.llm.near_dedup import find_near_duplicates
from siteledger.llm.piece_codec import encode_documents
from siteledger.llm.quality_neighbours import quality_score, train_quality
from siteledger.session import run_folder

MIN_QUALITY = 0.7
_MARK = "row key"


def _row_key(docs: DataFrame) -> str | None:
    """The column that holds the row keys, if there is one."""
    return next((f.name for f in docs.schema if f.metadata.get(_MARK)), None)


def _with_row_key(docs: DataFrame) -> DataFrame:
    name = "row_key"
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={_MARK: True}))


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their row keys; where these are missing, they are written first, so that they stay the same."""
    return docs if _row_key(docs) else staged(docs.sparkSession, _with_row_key(docs), "keyed-documents")


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts, with the row key in place of ``doc_id``."""
    return docs.select(F.col(_row_key(docs)).alias("doc_id"), "text")


def _without(docs: DataFrame, judged: DataFrame, name: str) -> DataFrame:
    """The documents that ``judged``, by row key, does not mark as dropped. Texts move only where the dropped rows are many."""
    key = _row_key(docs)
    dropped = staged(docs.sparkSession, judged.where("NOT kept").select(F.col("doc_id").alias(key)), name)
    return docs.join(dropped, key, "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose nearest labelled neighbours are mostly poor."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_row_key(docs.where(quality_score(model)(F.col("text")) >= MIN_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of equal texts, by way of a new digest index."""
    folder = run_folder(spark, "digest-index")
    index = DigestIndex(spark, "digests_" + folder[-32:], folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = _keyed(docs)
    return _without(docs, index.add(_by_key(docs)), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    docs = _keyed(docs)
    return _without(docs, find_near_duplicates(_by_key(docs)), "near-copies")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their targets, in training order, and adds each copy's ``position``."""
    docs = _keyed(docs)
    return mixed_documents(docs, key=_row_key(docs)).drop(_row_key(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents as piece ids, each ended by the end id, in training order.

    They are sorted before they are encoded: a range sort reads its input twice, and encoding keeps the order.
    """
    ordered = docs.select("doc_id", "position", "text").orderBy("position", "doc_id")
    rows = ordered.select(F.struct("doc_id", "position").alias("doc_id"), "text")
    encoded = encode_documents(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id.*", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_targets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of an input folder and returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
