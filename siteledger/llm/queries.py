"""The corpus operators applied to whole tables: each function takes the session and an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import curriculum, digest_index, language_id, line_labels, near_dedup, piece_codec, quality_neighbours, token_alignment, token_counts, url_filter, vector_search
from siteledger.llm.common import is_held_out
from siteledger.session import run_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    return url_filter.filter_urls(_table(spark, sf_dir, "pages"), url_filter.train_url_model(url_filter.example_urls(spark)))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicts the language of every document."""
    docs = _table(spark, sf_dir, "documents")
    found = language_id.predict_languages(docs, language_id.train_profiles(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups the near-duplicates among all documents."""
    return near_dedup.find_near_duplicates(_table(spark, sf_dir, "documents"))


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures every document and decides by rules and line labels whether it is kept."""
    docs = _table(spark, sf_dir, "documents")
    return line_labels.judge_documents(docs, line_labels.train_line_field(docs, _table(spark, sf_dir, "labels")))


def encode_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document into pieces, decodes it again, and returns lengths and digests of both."""
    model = _tokenizer("piece_bpe_32k.model")
    back = piece_codec.decode_documents(piece_codec.encode_documents(_table(spark, sf_dir, "documents"), model), model)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plans how many words the training mix takes from every document."""
    return curriculum.plan_mix(_table(spark, sf_dir, "documents"))


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores the quality of every document."""
    docs = _table(spark, sf_dir, "documents")
    scored = quality_neighbours.score_quality(docs, quality_neighbours.train_quality(docs, _table(spark, sf_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def drop_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adds all documents to a new digest index and reports which of equal texts stays."""
    folder = run_folder(spark, "digest-index")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = digest_index.DigestIndex(spark, "digests_" + folder[-32:], folder, buckets)
    return index.add(_table(spark, sf_dir, "documents"))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts the tokens of every document."""
    docs, path = _table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json")
    return token_counts.count_tokens(docs, path, token_counts.frequent_lengths(docs, path))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligns the byte-level and the piece tokens of every document and rates their links by corpus-wide counts."""
    aligned = token_alignment.align_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds the ten vectors closest to every hundredth one, by exact search."""
    vectors = vector_search.scaled_vectors(_table(spark, sf_dir, "embeddings"))
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 100 == 0))
