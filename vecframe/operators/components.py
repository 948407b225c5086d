"""Connected components of an edge table by alternating star contractions.

Each round first hooks every node's larger neighbours to its smallest one, then
its smaller neighbours, so trees turn into stars around the smallest id in a
number of rounds that grows with the logarithm of the longest path. Minima are
taken by aggregation, which combines inside each task, so a node with very many
neighbours is never gathered in one place. Every round is written out, which
keeps plans short and lets the job continue after executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.runtime import saved


def _hook_larger(edges: DataFrame) -> DataFrame:
    near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = near.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    return (near.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).unionByName(moved)


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of the edges; component is the smallest node id in it.

    Repeated edges count once; edges with a null end and links of a node with itself
    are ignored; no edges give no rows.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    ends = saved(ends.distinct(), "component-edges")
    links = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        links = saved(_hook_smaller(_hook_larger(links).distinct()).distinct(), "component-links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            break
        before = state
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (nodes.join(links.select(F.col("high").alias("node"), "low"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))
