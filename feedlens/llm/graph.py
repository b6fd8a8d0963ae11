"""Connected components of an edge table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import materialized


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b).

    Each round hooks every node to its smallest neighbour if that is smaller than itself and
    replaces the ends of all edges by what they are hooked to. At least half of the nodes that still
    have edges disappear each round, so the number of rounds grows with the logarithm of the largest
    component, whatever its shape.
    """
    edges = materialized(edges.where("a <> b").select("a", "b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        hooks = materialized(hooks)
        labels = materialized(labels.join(hooks.select(F.col("node").alias("component"), "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component")))
        ends = edges.join(hooks.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a").join(hooks.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
        edges = materialized(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a <> b").distinct())
    return labels
