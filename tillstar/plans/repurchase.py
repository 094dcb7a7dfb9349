"""Which customers will buy again in the next quarter.

A logistic model learns from the same quarter a year earlier: how often, how lately and
for how long customers had bought by then, and whether they bought again.  It then
scores the customers as they stand at the cutoff.  Nothing after the cutoff enters the
scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import sale_day
from tillstar.functions.rows import all_present
from tillstar.sources.storage import ensure_checkpoint_dir

FEATURES = ["all_days", "year_days", "half_days", "quarter_days", "idle", "tenure"]


def buying_days(stg: DataFrame) -> DataFrame:
    """Each day on which a customer bought, once."""
    return stg.where(all_present()).select("customer_id", sale_day("sale_date").alias("day")).distinct()


def history_until(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with a purchase before ``cutoff``: its features by then, log-scaled."""
    ago = F.datediff(F.lit(cutoff), F.col("day"))
    within = lambda n: F.count(F.when(ago <= n, 1))
    told = days.where(F.col("day") < F.lit(cutoff)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all_days"),
        within(365).alias("year_days"),
        within(183).alias("half_days"),
        within(92).alias("quarter_days"),
        F.min(ago).alias("idle"),
        F.max(ago).alias("tenure"),
    )
    return told.select("customer_id", *(F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES))


def with_outcome(history: DataFrame, days: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """Add ``bought``: whether the customer also bought from ``cutoff`` to the day before ``end``."""
    later = days.where((F.col("day") >= F.lit(cutoff)) & (F.col("day") < F.lit(end)))
    later = later.select("customer_id").distinct().withColumn("bought", F.lit(True))
    return history.join(later, "customer_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def repurchase_prediction(stg: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """Each customer's probability of buying from ``cutoff`` to the day before ``end``, and whether it did.

    Covers every customer id with a loadable line before the cutoff.  Where the year
    before has no customers of both outcomes to learn from, all get the same score, the
    share of buyers in it (one half without any).
    """
    ensure_checkpoint_dir(stg.sparkSession)
    days = buying_days(stg).checkpoint()
    earlier = [d.replace(year=d.year - 1) for d in (cutoff, end)]
    known = with_outcome(history_until(days, earlier[0]), days, *earlier).withColumn("label", F.col("bought").cast("double"))
    count, buyers = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = with_outcome(history_until(days, cutoff), days, cutoff, end)
    if not 0 < buyers < count:
        return now.select("customer_id", F.lit((buyers + 1) / (count + 2)).alias("score"), "bought")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="given"),
            StandardScaler(inputCol="given", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    ).fit(known)
    score = vector_to_array("probability")[1]
    return model.transform(now).select("customer_id", score.alias("score"), "bought")
