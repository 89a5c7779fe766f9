"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns node and component (its smallest node).

    ``links`` has columns a and b. In each round every node takes the smallest label among its
    neighbours and then the label of that label, so chains shrink by half or more; rounds end when
    no label changes. Each round is written to the shared folder, and links stay distributed.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("least"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "least").alias("component"), F.col("component").alias("was"))
        lower = materialize(lower, "labels")
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = materialize(lower.join(jump, "component", "left").select("node", F.least("component", "next").alias("component"), "was"), "labels")
        if new.where("component <> was").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
