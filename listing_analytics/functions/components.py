"""Connected components of a graph given as a table of edges.

Each round hangs every node under its smallest neighbour, follows those links to
their ends by doubling, and then contracts the graph to those ends. Long chains and
large stars both finish in a few rounds, and rounds go on until no edge is left,
so labels are always complete. Each step is cut with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for every node of ``edges`` (``a``, ``b``).

    Edges with a null end are ignored; a node linked only to itself is not listed.
    """
    links = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        parent = parent.select("node", F.least("node", "up").alias("up")).checkpoint()
        while True:
            above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
            higher = parent.join(above, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")).checkpoint()
            parent = higher.select("node", "up")
            if higher.where("moved").isEmpty():
                break
        if labels is None:
            labels = parent.select("node", F.col("up").alias("label"))
        else:
            labels = labels.join(parent.select(F.col("node").alias("label"), "up"), "label", "left").select("node", F.coalesce("up", "label").alias("label")).checkpoint()
        a, b = (parent.select(F.col("node").alias(c), F.col("up").alias(f"{c}_up")) for c in ("a", "b"))
        links = (links.join(a, "a").join(b, "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
    return labels
