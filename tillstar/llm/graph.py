"""Connected components of an edge table, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import cut


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link neighbours to the smallest node around each node.

    The minimum comes from an aggregation that is joined back, not from a
    window, so Spark can pre-aggregate and split a node with very many edges.
    """
    if larger:
        ends = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = ends.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    around = ends.join(lowest, "a")
    if larger:
        out = around.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = around.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node it can reach.

    Takes columns ``a`` and ``b`` of one orderable type; returns ``node`` and
    ``component``.  Alternates large-star and small-star steps until a round
    changes nothing; each round is written to the shared checkpoint folder, so
    a lost executor never restarts the iteration.
    """
    edges = cut(edges.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        edges = cut(_star(_star(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
