"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.session import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of the edges.

    ``edges`` has the columns ``a`` and ``b``. In each round every node takes the smallest label
    among its neighbours, then the label of that label, so that the number of rounds grows with
    the logarithm of the longest chain. Rounds go on until no label changes.
    """
    both = settle(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        told = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("_node")).agg(
            F.min("component").alias("_told"))
        nearer = labels.join(told, labels["node"] == told["_node"]).select(
            "node", F.col("component").alias("_before"), F.least("component", "_told").alias("_near"))
        jump = labels.select(F.col("node").alias("_label"), F.col("component").alias("_far"))
        after = settle(nearer.join(jump, nearer["_near"] == jump["_label"], "left").select(
            "node", "_before", F.least("_near", "_far").alias("component")))
        labels = after.drop("_before")
        if after.where("component != _before").isEmpty():
            return labels
