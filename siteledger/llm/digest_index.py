"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest, with the document that stays for
each. A new batch is deduplicated by a sort-merge anti-join with the index, and its new digests are
appended, so the cost of a batch follows the batch and one ordered read of 40-byte rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.common import ascii_lower, staged


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with A-Z lower-cased; NULL counts as the empty text."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


class DigestIndex:
    """A digest table at ``path``, opened or created under the catalog name ``table``.

    ``buckets`` is fixed when the index is created; choose it so that a bucket stays at a few hundred MB.
    A folder written earlier, also by another session, is opened by giving the same path and buckets.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicates a batch and appends its new digests.

        Returns one row per document of the batch, repeated rows included: ``doc_id``, ``keep_id`` (the
        document that stays), ``group_size`` (equal texts in this batch), ``kept``, ``text_sha256``.
        A text that the index already holds keeps the document recorded there; of new equal texts the
        largest ``doc_id`` stays. Adding a batch again, such as after a failure, gives the same answer.
        NULL and empty texts form one group. Of equal
        texts that all have a NULL ``doc_id``, each is kept. An empty batch adds nothing. Other columns are ignored.
        """
        batch = staged(self.spark, docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "batch-digests")
        groups = staged(
            self.spark,
            batch.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("group_size")),
            "batch-groups",
        )
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)

        # Only groups whose answer is not "this document, alone" are joined back, written out first so that
        # both sides of the join are plain shuffles and a text with very many copies can be split.
        shared = staged(
            self.spark,
            groups.join(self.rows().hint("merge"), "digest").where("group_size > 1 OR keep_id <> last_id").select("digest", "keep_id", "group_size"),
            "batch-verdicts",
        )
        found = batch.join(shared, "digest", "left")
        keep_id = F.coalesce("keep_id", "doc_id")
        return found.select(
            "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256"),
        )
