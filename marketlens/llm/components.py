"""Connected components of a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of node ids in either order. In turns, every
    node passes its smallest neighbour to its larger and to its smaller
    neighbours, until each component is a star around its smallest node.
    Every step is written to the checkpoint folder. Nodes without links to
    others do not appear.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges, before = materialize(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = materialize(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")), "least")
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = materialize(larger.distinct(), "links")
        least = materialize(larger.groupBy("high").agg(F.min("low").alias("least")), "least")
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
        edges = materialize(smaller.union(least.select("high", "least")).distinct(), "links")
