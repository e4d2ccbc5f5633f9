"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a target number of words. Its weight changes over training: a line from a start to an end
factor. The integral of that line is the source's cumulative demand; a document that begins at word ``c``
of its source is trained on when the demand reaches ``c``. Sources whose target exceeds their size run
through their documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.llm.common import count_words, staged, unit_hash

MAX_REPEATS = 3
# By weight 1, 2, 3: how a source's share of the mix develops, as factors at the start and the end.
# Their means are 1, so that the targets hold: light sources come early, heavy sources late.
CURRICULUM = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``source_docs``, ``weight``, ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, NULL last, weigh 1, 2, 3, repeating, and share the words of all sources.
    A target stops at ``max_repeats`` times its source's size; the excess is shared again by weight until
    no target is above. The work is on one row per source.
    """
    spark = sizes.sparkSession
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    per = staged(spark, per.withColumn("weight", (place - 1) % 3 + 1), "sources")
    limit = F.col("source_size") * float(max_repeats)
    level, before = 0.0, -1.0  # words per unit of weight; it only rises, as more sources reach their limit
    while level != before:
        before = level
        full = limit <= F.col("weight") * F.lit(before)
        r = per.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(full, limit).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        if r.weights:
            level = max(before, (r.total - r.fixed) / r.weights)
    return per.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def _time_of(offset: Column, target: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, the demand of a source reaches ``offset`` words: the inverse of its integral."""
    share = F.least(F.lit(1.0), offset / target)  # share * (start + end) / 2 = start * t + (end - start) * t^2 / 2
    root = F.sqrt(start * start + (end - start) * (start + end) * share)
    return F.when(target > 0, share * (start + end) / (start + root)).otherwise(0.0)


def plan_mix(docs: DataFrame, max_repeats: int = MAX_REPEATS, curriculum=CURRICULUM, seed: int = 11) -> DataFrame:
    """Decides for every document how often and when the mix takes it.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words, repeats counted),
    ``copies`` and ``positions`` (one per copy, 0 to 1), range-sorted by first position. A source's taken
    words miss its target by half a document at most. Documents run in a repeatable random order within
    their source. NULL sources form one source, NULL and empty texts have size 0 and take no words. Repeated
    rows count as documents of their own. An empty table gives an empty result. Other columns are ignored.

    Running sums go through about sqrt(n) slices of each source, so neither the rows of a slice nor the
    slices of a source pile up in one task, however large the source.
    """
    spark = docs.sparkSession
    sized = staged(spark, docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("_text")), "document-sizes")
    targets = staged(spark, source_targets(sized, max_repeats), "source-targets")
    order = unit_hash(F.col("doc_id"), F.lit(seed))
    placed = (
        sized.withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select("doc_id", "size", "_text", "source", "source_size", "target", "weight", order.alias("_order"), F.floor(order * F.ceil(F.sqrt("source_docs"))).alias("_slice"))
    )
    slices = placed.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("_s"), F.col("_slice").alias("_k"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size", "_text").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(slices, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_k")))

    begin = F.col("_before") + F.col("_within")
    middle = begin + F.col("size") / 2
    # Copy number e is taken if the middle of the document, in the source's e-th run, lies before the target.
    copies = F.when(F.col("size") == 0, (F.col("target") > 0).cast("int")).otherwise(
        F.least(F.lit(max_repeats), F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")))).cast("int")
    )
    pace = lambda end: F.element_at(F.array(*[F.lit(float(c[end])) for c in curriculum]), F.col("weight").cast("int"))
    runs = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda e: e < F.col("copies"))
    times = F.transform(runs, lambda e: _time_of(begin + e * F.col("source_size"), F.col("target"), pace(0), pace(1)))
    return (
        placed.withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", times.alias("positions"))
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id", "size")
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", position: str = "position", **options) -> DataFrame:
    """The training stream: every taken copy of every document, with its own columns, sorted by ``position`` (0 to 1).

    ``key`` names a column of whole numbers that is unique and never NULL. A column of ``docs`` that is named
    like ``position`` is replaced. ``options`` go to :func:`plan_mix`.
    """
    plan = plan_mix(docs.select(F.col(key).alias("doc_id"), "source", "text"), **options).where("copies > 0")
    plan = plan.select(F.struct(F.col("doc_id").alias("id")).alias("m"), F.explode("positions").alias("at"))
    met = docs.drop(position).alias("d").join(plan.alias("p"), F.col(f"d.{key}") == F.col("p.m.id"))
    return met.select("d.*", F.col("p.at").alias(position)).orderBy(position, key)
