"""Unusual sales: three-deviation outliers and a learned per-line anomaly score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.outliers import grouped_zscore_outliers, iterative_trimming, zscore_outliers
from tillstar.operators.skew import split_join, split_join_null_safe
from tillstar.plans.star import STAR_SQL_CTES, Warehouse
from tillstar.schemas import FACT_COLUMNS
from tillstar.sources.storage import ensure_checkpoint_dir


def sales_outliers(wh: Warehouse, k: float = 3.0) -> DataFrame:
    """Fact rows more than ``k`` sample deviations from the mean line amount."""
    return zscore_outliers(wh.fact, "total_amount", k).select(*FACT_COLUMNS, "mean", "stddev")


def outliers_by_category(wh: Warehouse, k: float = 3.0) -> DataFrame:
    """Fact rows more than ``k`` deviations from their own category's mean."""
    fact = split_join(wh.fact.select("sales_id", "product_key", "total_amount"), wh.products, ["product_key"])
    flagged = grouped_zscore_outliers(fact, ["product_category"], "total_amount", k)
    return flagged.select(
        "sales_id",
        "product_category",
        "total_amount",
        F.col("mean").alias("category_mean"),
        F.col("stddev").alias("category_stddev"),
    )


def iterative_outlier_trimming(wh: Warehouse, k: float = 3.0) -> DataFrame:
    """Each fact row removed by repeated three-deviation trimming, with its round."""
    return iterative_trimming(wh.fact.select("sales_id", "total_amount"), "sales_id", "total_amount", k)


# Scale that turns a median absolute deviation into a standard-deviation
# estimate for normally distributed data.
MAD_SCALE = 1.4826
# Width of the 10th–90th percentile range of a normal distribution in standard
# deviations.
DECILE_SCALE = 2.5631
# Combined robust score above which a line is flagged; on the sales lines this
# flags roughly the most unusual 1-2 %, while a line charged ten times its
# quantity × price scores in the hundreds.
ANOMALY_THRESHOLD = 5.0
# Smallest spread each feature may have, so a feature that is nearly constant
# (most lines charge exactly quantity × price) does not turn tiny differences
# into huge scores: 5 % in price, a quarter step of log quantity, 2 % of the amount.
SPREAD_FLOORS = {"log_price": 0.05, "qty": 0.25, "amount_gap": 0.02}


def _with_model(features: DataFrame, model: DataFrame) -> DataFrame:
    """Each row with its category's model values; those of the amount gap are of all rows."""
    gap = [c for c in model.columns if c.startswith("amount_gap")]
    overall = model.where("whole = 1").select(*gap).first() or [None] * len(gap)
    own = model.where("whole = 0").drop("whole", *gap)
    return split_join_null_safe(features, own, ["product_category"], "left").select(
        "*", *[F.lit(value).cast("double").alias(name) for name, value in zip(gap, overall)]
    )


def _robust_model(features: DataFrame) -> DataFrame:
    """Median and robust spread of every feature, per category and over all rows (``whole`` = 1).

    The spread is the larger of the scaled median absolute deviation and the
    inter-decile range over 2.563 (both estimate a standard deviation for
    normal data); the second keeps discrete features, such as quantities that
    are mostly 1, from getting a zero spread.  All come from approximate
    quantile sketches merged per group, so a hot group is summarised map-side.
    Two passes over the rows learn the whole model, which is then stored: it
    has one row per category.
    """
    ensure_checkpoint_dir(features.sparkSession)
    whole = F.grouping("product_category").alias("whole")

    def deciles(feature: str) -> list[Column]:
        q = F.percentile_approx(feature, [0.1, 0.5, 0.9], 10000)
        return [q[1].alias(f"{feature}_median"), ((q[2] - q[0]) / F.lit(DECILE_SCALE)).alias(f"{feature}_range")]

    def spread(feature: str) -> list[Column]:
        deviation = F.percentile_approx(F.abs(F.col(feature) - F.col(f"{feature}_median")), 0.5, 10000)
        return [
            F.max(f"{feature}_median").alias(f"{feature}_median"),
            F.greatest(deviation * F.lit(MAD_SCALE), F.max(f"{feature}_range")).alias(f"{feature}_spread"),
        ]

    medians = features.rollup("product_category").agg(whole, *[c for f in SPREAD_FLOORS for c in deciles(f)]).checkpoint()
    measured = _with_model(features, medians)
    return measured.rollup("product_category").agg(whole, *[c for f in SPREAD_FLOORS for c in spread(f)]).checkpoint()


def transaction_anomaly_scores(stg: DataFrame) -> DataFrame:
    """Score every staged line by how far it strays from the sales themselves.

    The model is learned from the data: per product category, the median and
    the median absolute deviation of the log unit price and of the log size of
    the quantity (returns count by their size),
    and over all lines those of the relative gap between the charged amount
    and quantity × price.  Each feature becomes a robust z-score; the line's
    score is their root sum of squares, and lines above 5 are flagged.
    Every staged line is scored; a NULL feature contributes nothing.
    """
    expected = F.col("quantity").cast("double") * F.col("price_per_unit").cast("double")
    features = stg.select(
        "*",
        F.when(F.col("price_per_unit") > 0, F.log(F.col("price_per_unit").cast("double"))).alias("log_price"),
        F.log1p(F.abs(F.col("quantity").cast("double"))).alias("qty"),
        (F.abs(F.col("total_amount").cast("double") - expected) / F.greatest(F.abs(expected), F.lit(0.01))).alias(
            "amount_gap"
        ),
    )
    scored = _with_model(features, _robust_model(features))

    def z(feature: str) -> Column:
        spread = F.greatest(F.col(f"{feature}_spread"), F.lit(SPREAD_FLOORS[feature]))
        return F.abs(F.col(feature) - F.col(f"{feature}_median")) / spread

    out = scored.select(
        "transaction_id",
        "sale_date",
        "customer_id",
        "product_category",
        "quantity",
        "price_per_unit",
        "total_amount",
        z("log_price").alias("price_z"),
        z("qty").alias("quantity_z"),
        z("amount_gap").alias("amount_gap_z"),
    )
    squares = [F.coalesce(F.col(c), F.lit(0.0)) ** 2 for c in ["price_z", "quantity_z", "amount_gap_z"]]
    score = F.sqrt(squares[0] + squares[1] + squares[2])
    return out.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.col("anomaly_score") > F.lit(ANOMALY_THRESHOLD)
    )


SALES_OUTLIERS_SQL = f"""
WITH {STAR_SQL_CTES}, st AS (
  SELECT AVG(CAST(total_amount AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(total_amount AS DOUBLE)) AS stddev FROM f
)
SELECT f.*, st.mean, st.stddev FROM f CROSS JOIN st
WHERE f.total_amount IS NOT NULL AND st.stddev > 0 AND ABS(CAST(f.total_amount AS DOUBLE) - st.mean) > 3 * st.stddev
"""

OUTLIERS_BY_CATEGORY_SQL = f"""
WITH {STAR_SQL_CTES}, fp AS (SELECT f.*, p.product_category FROM f JOIN p USING (product_key)),
st AS (
  SELECT product_category, AVG(CAST(total_amount AS DOUBLE)) AS m, STDDEV_SAMP(CAST(total_amount AS DOUBLE)) AS sd
  FROM fp GROUP BY product_category
)
SELECT fp.sales_id, fp.product_category, fp.total_amount, st.m AS category_mean, st.sd AS category_stddev
FROM fp JOIN st USING (product_category)
WHERE fp.total_amount IS NOT NULL AND st.sd > 0 AND ABS(CAST(fp.total_amount AS DOUBLE) - st.m) > 3 * st.sd
"""

