"""Groups of values that chains of links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.storage import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest value that a chain of ``links`` (``a``, ``b``) reaches from it.

    Every round gives each value the smallest root among its neighbours and then that
    root's own root, so the rounds grow with the logarithm of the longest chain.  Each
    round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = roots.select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        # Both a value and the root that it had until now learn of the smaller root.
        told = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        heard = told.select(F.col("root").alias("node"), "near").union(told.select("node", "near"))
        heard = heard.groupBy("node").agg(F.min("near").alias("near"))
        jumps = heard.select(F.col("node").alias("near"), F.col("near").alias("further"))
        new = heard.join(jumps, "near").select("node", F.least("near", "further").alias("new"))
        step = roots.join(new, "node").select("node", "root", "new").checkpoint()
        if step.where("new <> root").isEmpty():
            return roots
        roots = step.select("node", F.col("new").alias("root"))
