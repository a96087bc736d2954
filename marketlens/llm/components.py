"""Connected components of a graph of links, and durable intermediates.

Alternates two steps that keep what is connected and make it shallower: every
node hands its larger neighbours to its smallest one, then all its smaller ones.
When nothing changes, each node is linked to the smallest of its component.
Only grouped minima and joins are used, and each round is written to the
session's checkpoint folder, so no component has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.workspace import checkpoint_root


def materialized(frame: DataFrame) -> DataFrame:
    """The rows of a DataFrame, written to the shared checkpoint folder and read back.

    Later steps neither compute them again nor depend on the executors that did.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def _handed_to_smallest(links: DataFrame, node: str, neighbour: str) -> DataFrame:
    """For each node its neighbours, each linked to the smallest of them and the node."""
    smallest = links.groupBy(node).agg(F.min(neighbour).alias("_least"))
    smallest = smallest.select(node, F.least(node, "_least").alias("_least"))
    return links.join(smallest, node)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node of its component, for all linked nodes.

    `links` has two columns of the same type, in any order and direction.
    Nodes without a link to another node have no row.
    """
    a, b = links.columns
    links = materialized(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    before = None
    while True:
        # Larger neighbours go to the smallest neighbour.
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        handed = _handed_to_smallest(both, "node", "root").where("root > node")
        links = handed.select(F.col("root").alias("node"), F.col("_least").alias("root")).distinct()
        # Smaller neighbours, and the node itself, go to the smallest neighbour.
        handed = _handed_to_smallest(links, "node", "root")
        links = (
            handed.select(F.explode(F.array("node", "root")).alias("node"), F.col("_least").alias("root"))
            .where("node > root")
            .distinct()
        )
        links = materialized(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
