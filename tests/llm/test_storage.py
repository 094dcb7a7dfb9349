"""Lineage cuts keep their rows and leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillstar.llm.storage import cut


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (blocks.apply(i).getName() for i in range(blocks.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_no_shuffle_files_stay(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, held = shuffle_files(spark), spark.conf.get(setting)
    counts = cut(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # Spark removes them in the background
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(setting) == held
    assert sorted(r["count"] for r in counts.collect()) == [142, 143, 143, 143, 143, 143, 143]
