"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is part of it.

The rows of a group form a tree, and the roots of these trees form one more. A tree is cut into superblocks
of neighbouring nodes. On the way up, every superblock is reduced to one node, until one is left. On the way
down, the nodes of a superblock meet the steps that lead from it to the root; together they give each node
its proof, which is folded in the same pass. No task sees more than a superblock, however large a group is.

A proof is text: a step for each level, separated by spaces. A step is what gets hashed, with a bar where the
node from below goes, so ``ab12...|`` has a left neighbour, ``|ab12...`` a right one, and ``|`` none.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.common import staged
from siteledger.operators.ranking import rank_rows


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 of some values: each as its length in UTF-8, a colon and its text, or a hyphen for NULL."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(node: str, proof: str) -> str:
    """The root to which a proof leads from a node."""
    for step in proof.split():
        node = _digest(step.replace("|", node))
    return node


def _levels(block: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a superblock, then those of each level above, up to its own root."""
    levels = [block["node"].tolist()]
    for _ in range(min(height, (int(block["size"].iloc[0]) - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _proofs(levels: list[list[str]], outer: str) -> list[str]:
    """Proofs of a superblock's nodes, given the one of its root."""
    proofs = [outer]
    for nodes in reversed(levels[:-1]):
        steps = [f"{nodes[i - 1]}|" if i % 2 else f"|{nodes[i + 1]}" if i + 1 < len(nodes) else "|" for i in range(len(nodes))]
        proofs = [f"{step} {proofs[i // 2]}" for i, step in enumerate(steps)]
    return proofs


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Tables of nodes, from the given ones to the roots of their trees; each has one for every superblock of the table before."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, position, size = block.iloc[0][["tree", "position", "size"]]
        return pd.DataFrame([(tree, position >> height, -(-size >> height), _levels(block, height)[-1][0])], columns=["tree", "position", "size", "node"])

    tables = [nodes]
    while len(tables) == 1 or not tables[-1].where("size > 1").isEmpty():
        blocks = tables[-1].select("tree", "position", "size", "node").groupBy("tree", F.shiftright("position", height))
        tables.append(staged(nodes.sparkSession, blocks.applyInPandas(reduce, "tree string, position bigint, size bigint, node string"), "manifest-nodes"))
    return tables


def _descend(tables: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Proofs of the nodes in the first table of :func:`_climb`, given those of the trees' roots.

    ``outer`` has ``tree``, ``position``, ``proof``, ``subroot``, ``root``; so has the result, with ``id``,
    ``node`` and ``folded_root``, the fold of the column ``claimed``, where the first table has these columns.
    """

    def join(_, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, up = block.sort_values("position"), above.iloc[0]
        proofs = _proofs(_levels(block, height), up["proof"])
        found = block.drop(columns=["size", "claimed"], errors="ignore").assign(proof=proofs, subroot=up["subroot"], root=up["root"])
        return found.assign(folded_root=list(map(fold, block["claimed"], proofs))) if "claimed" in block else found

    for nodes in tables[-2::-1]:
        schema = "tree string, position bigint, proof string, subroot string, root string, node string"
        if "claimed" in nodes.columns:
            schema += ", id string, folded_root string"
        blocks = nodes.groupBy("tree", F.shiftright("position", height))
        outer = staged(nodes.sparkSession, outer, "manifest-proofs").groupBy("tree", "position")
        outer = blocks.cogroup(outer).applyInPandas(join, schema)
    return outer


def prove_rows(rows: DataFrame, height: int = 10) -> DataFrame:
    """Builds the manifest of ``doc_id``, ``lang``, ``leaf``, ``claimed`` and checks every row against it.

    ``leaf`` is the digest that the manifest records for a row, ``claimed`` the digest of what is to be
    checked, such as a later copy (see :func:`row_digest`). Returns a row for each: ``doc_id``, ``leaf``,
    ``subroot`` (of its ``lang``), ``root``, ``proof`` (see the module), ``folded_root`` (where the proof
    leads from ``claimed``) and ``verified`` (whether that is the root).

    Within a language, leaves ascend by ``doc_id``, NULL first, then by digest, so repeated rows lie side by
    side, each a leaf of its own. Two neighbours make a node, and so does a last one left alone. Languages
    are ordered by their bytes, NULL first. A superblock has up to 2^``height`` nodes; the result does not
    depend on it. An empty table gives an empty result, other columns are ignored.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "claimed")
    leaves = staged(spark, leaves.withColumns({"has_id": F.col("doc_id").isNotNull(), "number": F.coalesce("doc_id", F.lit(0))}), "manifest-leaves")
    places = rank_rows(leaves, [(c, False) for c in ("has_id", "number", "node", "claimed")], ["tree"], "place", rank_type="bigint")
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    position = (F.col("place") - 1).alias("position")
    placed = places.join(sizes, "tree").select("tree", position, "size", "node", "claimed", F.col("doc_id").cast("string").alias("id"))
    tables = _climb(staged(spark, placed, "manifest-order"), height)

    # The roots of the languages are the leaves of one more tree.
    subroots = rank_rows(tables[-1].select(F.col("tree").alias("name"), "node"), [("name", False)], rank_col="place", rank_type="bigint")
    subroots = staged(spark, subroots.select(F.lit("").alias("tree"), position, F.lit(tables[-1].count()).cast("bigint").alias("size"), "node", "name"), "manifest-subroots")
    top = _climb(subroots.drop("name"), height)
    proofs = _descend(top, top[-1].select("tree", "position", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root")), height)
    outer = subroots.join(proofs.select("position", "proof", "root"), "position")
    outer = outer.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("position"), "proof", F.col("node").alias("subroot"), "root")

    return _descend(tables, outer, height).select(
        F.col("id").cast("bigint").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
