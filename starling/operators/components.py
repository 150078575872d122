"""Connected components by alternating star contractions.

Every round replaces the edges by edges of the same components that point at
smaller nodes: first each node sends its larger neighbours to its smallest one
(large star), then its smaller neighbours to the smallest of them (small star).
Long chains halve, so the number of rounds grows with the logarithm of a
component's size.  The loop ends when the edges no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links``, a table of two columns.

    A component is named by its smallest node.  Links may repeat, point either way
    and join a node to itself; those with a NULL end are left out.  An empty table
    gives an empty result.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a).isNull() | F.col(b).isNull()).alias("open"))
    edges = edges.where("NOT open").drop("open").distinct().checkpoint()
    alone = edges.where("u = v").select("u", "v")
    edges = edges.where("u <> v")
    print_of = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == print_of:
            break
        print_of = tuple(row)
    nodes = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), "v")).union(alone)
    return nodes.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
