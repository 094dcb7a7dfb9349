"""Lineage cuts in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.sources.storage import ensure_checkpoint_dir

# Whether Spark removes a query's shuffle files at its end, not when the driver next collects garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder.

    Nothing reads the shuffle files behind them again, so these go at once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for frames made after it
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)
