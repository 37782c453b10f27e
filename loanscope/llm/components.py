"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, for the nodes of `edges` (a, b).

    Every node takes the smallest label among its neighbours', then the label
    of that label, until nothing changes; long chains shrink by half a round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "component"), "b").groupBy("a").agg(
            F.min("component").alias("near")
        )
        lowered = labels.join(near, "a").select("a", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("a").alias("low"), F.col("component").alias("lower"))
        found = stored(
            lowered.join(jump, "low").select("a", F.least("low", "lower").alias("component"), "old"), "labels"
        )
        labels = found.select("a", "component")
        if found.where("component != old").isEmpty():
            return labels.withColumnRenamed("a", "node")
