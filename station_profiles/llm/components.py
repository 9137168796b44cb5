"""Connected components of a graph of links, by labels that spread and jump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node
    that can be reached.

    In each pass a node takes the smallest label around it and then the label of
    that label's node, so the number of passes grows with the logarithm of the
    longest path.  A pass combines labels before its shuffle, and each result is
    saved, so that hot nodes and lost executors do no harm."""
    links = links.where("a <> b")
    links = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        around = (links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("around")))
        spread = (labels.join(around, labels.node == around.a)
                  .select("node", F.col("component").alias("old"), F.least("component", "around").alias("component")))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("further"))
        after = saved(spread.join(heads, spread.component == heads["head"])
                      .select("node", "old", F.least("component", "further").alias("component")), "components")
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
