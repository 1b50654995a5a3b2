"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termspace.llm.tables import stage


def components(links: DataFrame) -> DataFrame:
    """`node` and its `component`, the smallest node it is linked to over any path.

    `links` has `a` and `b`. Each round every node takes the smallest label of
    its neighbours and then follows that label one step further, so distances
    halve; labels live in stored tables and never reach the driver.
    """
    edges = stage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = edges.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        closer = stage(closer, "labels")
        ahead = closer.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        moved = closer.join(ahead, "component", "left").select("node", "before", F.coalesce("ahead", "component").alias("component"))
        moved = stage(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
