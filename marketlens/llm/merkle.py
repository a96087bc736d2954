"""A Merkle tree over all documents, with a proof for each of them.

A document's leaf is the digest of its columns. The leaves of a source, in the
order of doc_id, are combined in runs of sixteen until one node remains, and
the nodes of all sources likewise. A proof holds a leaf's siblings on the way to
the root: whoever has the root can check a single document without the others.

Leaves are numbered within their source and reduced in superblocks of a fixed
number of places, so no task depends on the size of a source. What a superblock
needs from outside, the siblings above its own top node, is found from the root
downwards. Then leaves and outer siblings of a superblock meet in one task, which
reduces the leaves again, completes their proofs and folds the documents as they
are found now up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import materialized

#: Nodes that are combined into one, and levels of a superblock.
RUN, LEVELS = 16, 3
SUPERBLOCK = RUN**LEVELS

#: Columns of a document that its leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, `-` for NULL."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's place in its tree, from 0, and the number of nodes of the tree (total).

    Rows are sorted over all partitions at once, and only the numbers of rows
    per partition and tree are added up, so a tree may hold any share of them.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The id holds the partition in its upper bits and counts the rows of each.
    ordered = materialized(ordered.withColumn("row", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")
    )
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def n_levels(total: int) -> int:
    """Levels that a superblock of a tree with so many nodes is reduced by."""
    levels = 0
    while total > 1 and levels < LEVELS:
        total, levels = -(-total // RUN), levels + 1
    return levels


def parents(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[start : start + RUN])) for start in range(0, len(nodes), RUN)]


def block_proofs(nodes: list[str], total: int, outer: list[str]) -> list[list[str]]:
    """The proof of every node of a superblock; `outer` is that of the superblock's top node."""
    proofs: list[list[str]] = [[] for _ in nodes]
    below = 1
    for _ in range(n_levels(total)):
        beside = []
        for place in range(len(nodes)):
            start = place - place % RUN
            beside.append(["".join(nodes[start:place]), "".join(nodes[place + 1 : start + RUN])])
        for place, proof in enumerate(proofs):
            proof += beside[place // below]
        nodes, below = parents(nodes), below * RUN
    return [proof + outer for proof in proofs]


def fold(leaf: str, proof: list[str]) -> str:
    """The root that follows from a leaf and its proof: on each level what is left and right of it."""
    for left, right in zip(proof[::2], proof[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the top nodes of their superblocks, and so on up to one node per tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        total = int(block["total"].iloc[0])
        level = block.sort_values("place")["node"].tolist()
        for _ in range(n_levels(total)):
            level = parents(level)
        place = block["place"].iloc[0] // SUPERBLOCK
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": place, "total": -(-total // SUPERBLOCK), "node": level})

    found = [nodes]
    while len(found) == 1 or not found[-1].where("total > 1").isEmpty():
        below = found[-1].select("tree", "place", "total", "node")
        blocks = below.groupBy("tree", F.floor(F.col("place") / SUPERBLOCK))
        found.append(materialized(blocks.applyInPandas(top, "tree string, place long, total long, node string")))
    return found


def superblocks_with_outer(nodes: DataFrame, outer: DataFrame):
    """Superblocks, each cogrouped with the proof of its top node."""
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / SUPERBLOCK))
    return blocks.cogroup(outer.groupBy("tree", "place"))


def outer_proofs(found: list[DataFrame], outer: DataFrame) -> DataFrame:
    """From the proofs of the trees' top nodes (tree, place, proof) to those of the nodes in the lowest tier of `found`."""

    def proofs(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        proof = block_proofs(block["node"].tolist(), int(block["total"].iloc[0]), list(above["proof"].iloc[0]))
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "proof": proof})

    for nodes in reversed(found[:-1]):
        nodes = nodes.select("tree", "place", "total", "node")
        outer = superblocks_with_outer(nodes, outer).applyInPandas(proofs, "tree string, place long, proof array<string>")
    return outer


def prove(leaves: DataFrame) -> DataFrame:
    """Proof, subroot and root of every leaf, and the root that follows from the row as it is now.

    `leaves` has the columns doc_id, source, leaf and found, the leaf of the row
    as it is found now. The result has doc_id, leaf, subroot, root, proof
    and folded_root; a row is unchanged if folded_root equals root. A proof
    lists, from the leaf upwards, the siblings to the left and to the right,
    each as one text. The NULL source and NULL ids come first, and rows of one
    id are ordered by their leaves. Without leaves there are no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts like the source, NULL first
    nodes = numbered(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "found"), "doc_id", "node")
    of_sources = tiers(nodes)

    subroots = of_sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "node")
    subroots = numbered(subroots, "source_tree")
    of_all = tiers(subroots)
    root = of_all[-1].select("tree", "place", F.expr("CAST(array() AS array<string>)").alias("proof"))
    above = outer_proofs(of_all, root).join(subroots, ["tree", "place"])
    above = above.crossJoin(F.broadcast(of_all[-1].select(F.col("node").alias("root"))))  # one row
    above = above.select(
        F.col("source_tree").alias("tree"),
        F.lit(0).cast("long").alias("place"),
        "proof",
        F.col("node").alias("subroot"),
        "root",
    )
    above = materialized(above)

    def proved(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        above = outer.iloc[0]
        proofs = block_proofs(block["node"].tolist(), int(block["total"].iloc[0]), list(above["proof"]))
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "leaf": block["node"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof": proofs,
                "folded_root": [fold(found, proof) for found, proof in zip(block["found"], proofs)],
            }
        )

    outer = outer_proofs(of_sources[1:], above.select("tree", "place", "proof"))
    outer = outer.join(above.select("tree", "subroot", "root"), "tree")
    # As text, since pandas turns whole numbers with NULLs among them into floating point.
    nodes = nodes.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string"
    rows = superblocks_with_outer(nodes, outer).applyInPandas(proved, schema)
    return rows.withColumn("doc_id", F.col("doc_id").cast(leaves.schema["doc_id"].dataType))


def verify_documents(documents: DataFrame) -> DataFrame:
    """Proves all documents and checks them against their texts as they are now (found_text).

    `documents` has the columns of `LEAF_COLUMNS` and found_text. Adds the column
    verified to what `prove` returns.
    """
    was = [F.col(name) for name in LEAF_COLUMNS]
    now = [F.col("found_text" if name == "text" else name) for name in LEAF_COLUMNS]
    leaves = documents.select("doc_id", "source", leaf_digest(*was).alias("leaf"), leaf_digest(*now).alias("found"))
    return prove(materialized(leaves)).withColumn("verified", F.col("folded_root") == F.col("root"))
