"""Connected components of a link table, by alternating star contractions.

Every step is a join and an aggregation over the links, so neither a long chain nor a node
with very many links has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winscore.llm.runtime import written


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "_a")


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per node that has a link; component is its smallest node.

    ``links`` has columns a and b of an orderable type, in either direction and repeated at
    will. Nodes without links are not returned.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        # Every node's larger neighbours move to its smallest neighbour, then so do the smaller ones.
        both = links.union(links.select("b", "a"))
        near = _nearest(both)
        large = both.join(near, F.col("a") == F.col("_a")).where("b > a")
        large = large.select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        small = large.join(_nearest(large), F.col("a") == F.col("_a"))
        moved = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b").where("a <> b")
        links = written(moved.distinct(), "links")
        inner = links.select(F.col("b").alias("_b")).distinct()
        split = links.groupBy("a").count().where("count > 1")
        if split.isEmpty() and links.join(inner, F.col("a") == F.col("_b"), "left_semi").isEmpty():
            # Stars only: each node has one link left, and it leads to a root.
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
