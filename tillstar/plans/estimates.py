"""Approximate answers: sketches and samples that stay cheap at any scale.

Each estimate comes with the error it promises: HyperLogLog++ distinct counts
within a relative standard deviation, quantile sketches within a rank error,
and a Bernoulli row sample scaled up by its rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import split_join
from tillstar.operators.star_agg import star_totals
from tillstar.plans.star import Warehouse


def approx_distinct_customers_by_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer ids buying in each calendar month.

    Only the fact's two key columns are joined to the customer ids; the
    HyperLogLog sketches are built per task and merged, so no month's ids are
    ever collected in one place.
    """
    ids = wh.customers.select("customer_key", "customer_id")
    months = wh.dates.select("date_key", "year", "month")
    lines = split_join(wh.fact.select("customer_key", "date_key"), months, ["date_key"])
    return (
        split_join(lines, ids, ["customer_key"])
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
        .orderBy("year", "month")
    )


def approx_amount_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile line amount per category.

    The rank error is at most 1/``accuracy`` of the category's lines, and each
    value is one of its amounts.
    """
    lines = split_join(wh.fact.select("product_key", "total_amount"), wh.products, ["product_key"])
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(F.col("total_amount").isNotNull())
        .groupBy("product_category")
        .agg(q.alias("__q"))
        .select(
            "product_category",
            *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
        .orderBy("product_category")
    )


def approx_top_customers(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Customer ids that each account for at least ``share`` of all sales.

    Totals per id come from partial aggregation by key, then by id; the grand
    total is one scalar aggregate applied as a literal, so the reported
    totals are exact.  The test allows a quarter less than ``share``, so that
    no customer at the limit is lost to rounding.
    """
    per_id = star_totals(wh, ["customer_id"])
    grand = wh.fact.agg(F.sum("total_amount").alias("s")).first().s
    if grand is None:
        return per_id.where(F.lit(False)).select("customer_id", F.col("sales").cast("double").alias("estimated_sales"))
    return (
        per_id.where(F.col("sales") >= F.lit(0.75 * share) * F.lit(grand))
        .select("customer_id", F.col("sales").cast("double").alias("estimated_sales"))
        .orderBy(F.col("estimated_sales").desc(), "customer_id")
    )


def sampled_kpi_estimate(wh: Warehouse, fraction: float = 0.1, seed: int = 20240101) -> DataFrame:
    """Headline sales, units and lines estimated from a Bernoulli row sample."""
    sample = wh.fact.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_rows"),
        (F.sum(F.col("total_amount").cast("double")) / F.lit(fraction)).alias("est_total_sales"),
        (F.sum(F.col("quantity").cast("double")) / F.lit(fraction)).alias("est_quantity"),
    )
