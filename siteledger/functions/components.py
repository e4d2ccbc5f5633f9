"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("dst", "src"))


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """One map ``v -> to``: every node to the end of its chain of ever smaller least neighbours."""
    hop = _both_ways(edges).groupBy("src").agg(F.min("dst").alias("m"))
    hop = hop.select(F.col("src").alias("v"), F.least("src", "m").alias("to")).checkpoint()
    while True:
        ahead = hop.select(F.col("v").alias("to"), F.col("to").alias("next"))
        jumped = hop.join(ahead, "to").select("v", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")).checkpoint()
        hop = jumped.select("v", "to")
        if jumped.where("moved").isEmpty():
            return hop


def connected_components(edges: DataFrame) -> DataFrame:
    """``(v, label)`` for every node on an edge: the smallest node of its component.

    ``edges`` has ``src`` and ``dst`` of one ordered type; direction, repeats and loops do not matter. Each
    round hooks every node onto its least neighbour, follows these hooks to their ends, and applies the same
    map to node labels and to both ends of the edges, so that an edge disappears only once its ends share a
    label. It ends when no edge is left; every round at least halves the nodes that still have one. Each
    step is checkpointed in the shared folder, which keeps lineage short and survives lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select("src", "dst")
    labels = _both_ways(given).select(F.col("src").alias("v"), F.col("src").alias("label")).distinct().checkpoint()
    left = given.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    while not left.isEmpty():
        to = _least_neighbours(left)
        labels = labels.join(to.withColumnRenamed("v", "label"), "label", "left").select("v", F.coalesce("to", "label").alias("label")).checkpoint()
        left = (
            left.join(to.select(F.col("v").alias("src"), F.col("to").alias("a")), "src")
            .join(to.select(F.col("v").alias("dst"), F.col("to").alias("b")), "dst")
            .where("a <> b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
            .checkpoint()
        )
    return labels
