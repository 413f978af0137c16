"""Connected components over 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for each node of the undirected links ``(a, b)``; the label is the component's smallest node.

    Each round takes the smallest label among a node's neighbours and then follows
    that label's own label, so the rounds grow with the logarithm of a component's
    width. Only the number of changed labels reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        far = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        moved = stored(step.join(far, "via").select("node", "old", F.least("via", "far").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels
