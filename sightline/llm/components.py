"""Connected components of a graph whose edges stay distributed.

Large-star and small-star steps alternate: each links a node's neighbours to
the smallest node among them, until every component is a star around its
smallest node. The number of steps grows with the logarithm of the graph, and
each step writes its edges to the shared folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import staged


def _smallest(edges: DataFrame) -> DataFrame:
    """(node, near) edges, each with the smallest of the node and its neighbours."""
    least = edges.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "near").union(edges.select(F.col("near"), F.col("node")).toDF("node", "near"))
    return _smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    found = _smallest(down)
    linked = found.select(F.col("near").alias("node"), F.col("least").alias("near")).where("node <> near")
    return linked.union(found.select("node", F.col("least").alias("near"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (first two columns).

    component is the smallest node reachable. Direction, repeats and loops do
    not matter; a node that has only a loop is left out.
    """
    now = staged(edges.toDF("node", "near").where("node <> near"), "edges")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select("node", F.col("near").alias("component")).union(
                now.select(F.col("near").alias("node"), F.col("near").alias("component"))).distinct()
        seen = state
        now = staged(_small_star(_large_star(now)), "edges")
