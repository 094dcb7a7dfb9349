"""Monthly sales forecast per product category: trend times seasonality.

The monthly history per category is small (categories × months), so the
model fits with plain aggregates and per-category windows: seasonal indices
by the ratio to a centred 12-month moving average, and an ordinary
least-squares trend through the deseasonalised sales.  The forecast for a
future month is trend × index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.star_agg import star_totals
from tillstar.plans.star import Warehouse


def monthly_history(wh: Warehouse) -> DataFrame:
    """Sales per (category, month), with a running month index ``t``."""
    t = star_totals(wh, ["product_category", "year", "month"])
    return t.select(
        "product_category",
        "year",
        "month",
        (F.col("year") * 12 + F.col("month") - 1).alias("t"),
        F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("y"),
    )


def monthly_sales_forecast(wh: Warehouse, horizon: int = 3) -> DataFrame:
    """Forecast every category's sales for the ``horizon`` months after the last month of all data."""
    return monthly_sales_forecast_from_history(monthly_history(wh), horizon)


def without_gaps(hist: DataFrame) -> DataFrame:
    """The history with a row of zero sales for each month that a category lacks, up to the last month of all."""
    last = hist.agg(F.max("t").alias("t")).first().t
    if last is None:
        return hist
    months = hist.groupBy("product_category").agg(F.explode(F.sequence(F.min("t"), F.lit(last))).alias("t"))
    known = hist.select(F.col("product_category").alias("known_category"), F.col("t").alias("known_t"), "y")
    same = F.col("product_category").eqNullSafe(F.col("known_category")) & (F.col("t") == F.col("known_t"))
    return months.join(known, same, "left").select(
        "product_category",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        "t",
        F.coalesce("y", F.lit(0.0)).alias("y"),
    )


def monthly_sales_forecast_from_history(hist: DataFrame, horizon: int = 3) -> DataFrame:
    """The forecast from a history of ``product_category, year, month, t, y`` rows.

    Seasonal indices come from the ratio of each month's sales to the centred
    2×12 moving average around it (defined where the thirteen surrounding
    months all exist), averaged per calendar month and normalised to a mean
    of 1; months without a ratio get index 1, and so do all months of a category
    whose ratios are all 0.  The trend is an ordinary least-squares line through
    the deseasonalised sales.  A calendar month that never sells has index 0: it
    is left out of the line, as its sales tell nothing about the level, and its
    forecast is 0.  Windows run per category over its months, so each holds at
    most the months of history.
    """
    hist = without_gaps(hist)
    by_t = Window.partitionBy("product_category").orderBy("t")
    ma = (
        F.sum("y").over(by_t.rangeBetween(-5, 5))
        + F.lit(0.5) * F.coalesce(F.sum("y").over(by_t.rangeBetween(-6, -6)), F.lit(0.0))
        + F.lit(0.5) * F.coalesce(F.sum("y").over(by_t.rangeBetween(6, 6)), F.lit(0.0))
    ) / F.lit(12.0)
    span = F.count(F.lit(1)).over(by_t.rangeBetween(-6, 6))
    ratios = hist.select("*", F.when((span == 13) & (ma > 0), F.col("y") / ma).alias("ratio"))
    raw_index = ratios.groupBy("product_category", "month").agg(F.avg("ratio").alias("raw_index"))
    per_category = Window.partitionBy("product_category")
    index = raw_index.select(
        "product_category",
        "month",
        F.coalesce(
            F.try_divide("raw_index", F.avg("raw_index").over(per_category)), F.lit(1.0)
        ).alias("seasonal_index"),
    )
    adjusted = hist.join(index, ["product_category", "month"], "left").withColumn(
        "seasonal_index", F.coalesce("seasonal_index", F.lit(1.0))
    )
    adjusted = adjusted.withColumn("level", F.try_divide("y", "seasonal_index"))
    told = F.when(F.col("level").isNotNull(), F.col("t"))
    fit = adjusted.groupBy("product_category").agg(
        F.avg(told).alias("t_mean"),
        F.avg("level").alias("y_mean"),
        F.covar_pop("t", "level").alias("cov"),
        F.var_pop(told).alias("var"),
        F.max("t").alias("t_last"),
    )
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    trend = fit.select(
        "product_category",
        "t_last",
        slope.alias("slope"),
        (F.col("y_mean") - slope * F.col("t_mean")).alias("intercept"),
    )
    future = trend.select(
        "*", F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t")
    ).select(
        "product_category",
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        (F.col("intercept") + F.col("slope") * F.col("t")).alias("trend"),
    )
    return (
        future.join(index, ["product_category", "month"], "left")
        .select(
            "product_category",
            "year",
            "month",
            "trend",
            F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
        )
        .withColumn("forecast_sales", F.greatest(F.col("trend") * F.col("seasonal_index"), F.lit(0.0)))
        .orderBy("product_category", "year", "month")
    )
