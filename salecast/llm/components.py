"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed


def _star(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest among them.

    ``links`` are (node, near).  The minimum is a partial aggregation and is
    joined back, so a node with very many neighbours never forms one group.
    With ``keep_larger`` only neighbours above the node move.
    """
    lowest = checkpointed(links.groupBy("node").agg(F.min("near").alias("low"))
                          .select("node", F.least("node", "low").alias("low")))
    moved = links.join(lowest, "node")
    if keep_larger:
        moved = moved.filter("near > node").select(F.col("near").alias("node"), "low")
    else:
        moved = moved.select(F.col("near").alias("node"), "low").union(lowest.select("node", "low"))
    return moved.filter("node != low").distinct().select("node", F.col("low").alias("near"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots themselves.

    The root is the component's smallest node.  Alternates two local steps that
    tie nodes to smaller neighbours until every component is a star; the number
    of steps grows with the logarithm of the longest path.  Each step is
    checkpointed.  No links give no rows.
    """
    tree = checkpointed(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    state = None
    while True:
        both = tree.union(tree.select(F.col("near").alias("node"), F.col("node").alias("near")))
        tree = checkpointed(_star(checkpointed(_star(both, True)), False))
        # In a finished star no root has a root of its own and no node has two.
        last, state = state, tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast(
            "decimal(38,0)"))).first()
        if state == last:
            return tree.select("node", F.col("near").alias("root"))
