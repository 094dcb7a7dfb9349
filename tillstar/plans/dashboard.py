"""Datasets behind the sales dashboard: slicers, cards and visuals.

Every visual accepts a sliced warehouse from ``slice_sales``, because the
dashboard's month, category and day slicers filter all of its visuals.  Profit
is a flat margin of sales (``functions.money.DEFAULT_MARGIN``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import DEFAULT_MARGIN, money_total, profit, share
from tillstar.operators.skew import split_join
from tillstar.operators.star_agg import star_totals
from tillstar.plans.reports import SALES_ROWS_SQL
from tillstar.plans.star import STAR_SQL_CTES, Warehouse
from tillstar.sources.tables import write_table


def slice_sales(
    wh: Warehouse,
    months: list[int] | None = None,
    categories: list[str] | None = None,
    days: list[int] | None = None,
) -> Warehouse:
    """Keep the fact rows in the given months, categories and days of month.

    Within a list any element matches; between lists all must match; ``None``
    keeps everything.  Category text matches exactly.  The slicers select
    dimension members first; the fact is then semi-joined to those members,
    which are bounded by the calendar and the category list.
    """
    fact = wh.fact
    if months is not None or days is not None:
        dates = wh.dates
        if months is not None:
            dates = dates.where(F.col("month").isin(list(months)))
        if days is not None:
            dates = dates.where(F.col("day").isin(list(days)))
        fact = split_join(fact, dates.select("date_key"), ["date_key"], "left_semi")
    if categories is not None:
        products = wh.products.where(F.col("product_category").isin(list(categories)))
        fact = split_join(fact, products.select("product_key"), ["product_key"], "left_semi")
    return Warehouse(wh.customers, wh.products, wh.dates, fact.select(wh.fact.columns))


def slice_sales_sql(months: list[int], categories: list[str], days: list[int]) -> str:
    """DuckDB statement of a slice over the staging rows, keyed like the fact."""
    cats = ", ".join("'" + c.replace("'", "''") + "'" for c in categories)
    return f"""
WITH {STAR_SQL_CTES}
SELECT f.* FROM f JOIN d USING (date_key) JOIN p USING (product_key)
WHERE d.month IN ({", ".join(map(str, months))})
  AND p.product_category IN ({cats})
  AND d.day IN ({", ".join(map(str, days))})
"""


def kpi_cards(wh: Warehouse, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """Units sold, transactions (non-NULL ids, not distinct), profit and sales."""
    t = star_totals(wh, [])
    return t.select(
        F.col("units").alias("total_quantity_sold"),
        F.col("transactions").alias("total_transactions"),
        profit("sales", margin).alias("total_profit"),
        money_total("sales").alias("total_sales"),
    )


KPI_CARDS_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(COUNT(transaction_id) AS BIGINT) AS total_transactions,
       CAST(ROUND(SUM(total_amount) * 0.35, 2) AS DECIMAL(38,2)) AS total_profit,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales
"""


def _mark_extremes(df: DataFrame, value: str) -> DataFrame:
    """Flag rows equal to the largest and the smallest ``value``.

    The frame is a small report (one row per weekday or category), so a
    whole-result window is bounded.
    """
    everything = Window.partitionBy()
    v = F.col(value)
    return df.withColumn("is_highest", F.coalesce(v == F.max(v).over(everything), F.lit(False))).withColumn(
        "is_lowest", F.coalesce(v == F.min(v).over(everything), F.lit(False))
    )


def profit_by_weekday(wh: Warehouse, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """Profit per weekday with the most and least profitable days marked."""
    t = star_totals(wh, ["day_name"]).select("day_name", profit("sales", margin).alias("total_profit"))
    return _mark_extremes(t, "total_profit").orderBy("day_name")


PROFIT_BY_WEEKDAY_SQL = f"""
WITH {SALES_ROWS_SQL}, t AS (
  SELECT dayname(sale_day) AS day_name, CAST(ROUND(SUM(total_amount) * 0.35, 2) AS DECIMAL(38,2)) AS total_profit
  FROM sales GROUP BY 1
)
SELECT day_name, total_profit,
       COALESCE(total_profit = MAX(total_profit) OVER (), FALSE) AS is_highest,
       COALESCE(total_profit = MIN(total_profit) OVER (), FALSE) AS is_lowest
FROM t ORDER BY day_name
"""


def transactions_by_weekday(wh: Warehouse) -> DataFrame:
    """Transaction volume (non-NULL ids, not distinct) per weekday."""
    t = star_totals(wh, ["day_name"])
    return t.select("day_name", F.col("transactions").alias("total_transactions")).orderBy("day_name")


TRANSACTIONS_BY_WEEKDAY_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT dayname(sale_day) AS day_name, CAST(COUNT(transaction_id) AS BIGINT) AS total_transactions
FROM sales GROUP BY 1 ORDER BY 1
"""


def sales_by_month_name(wh: Warehouse) -> DataFrame:
    """The named monthly sales series for each year, in time order."""
    t = star_totals(wh, ["year", "month", "month_name"])
    return t.select("year", "month", "month_name", money_total("sales").alias("total_sales")).orderBy(
        "year", "month"
    )


SALES_BY_MONTH_NAME_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT CAST(year(sale_day) AS INT) AS year, CAST(month(sale_day) AS INT) AS month,
       monthname(sale_day) AS month_name, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1, 2, 3 ORDER BY year, month
"""


def gender_sales_share(wh: Warehouse) -> DataFrame:
    """Sales per recorded gender with each group's share of all sales."""
    t = star_totals(wh, ["gender"]).select("gender", money_total("sales").alias("total_sales"))
    whole = F.sum("total_sales").over(Window.partitionBy())
    return t.select("gender", "total_sales", share("total_sales", whole).alias("share")).orderBy(
        F.col("total_sales").desc_nulls_last(), "gender"
    )


GENDER_SALES_SHARE_SQL = f"""
WITH {SALES_ROWS_SQL}, t AS (
  SELECT gender, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales FROM sales GROUP BY 1
)
SELECT gender, total_sales,
       CAST(total_sales AS DOUBLE) / NULLIF(CAST(SUM(total_sales) OVER () AS DOUBLE), 0) AS share
FROM t ORDER BY total_sales DESC NULLS LAST, gender
"""


def category_performance(wh: Warehouse) -> DataFrame:
    """Sales per category with the strongest and weakest categories marked."""
    t = star_totals(wh, ["product_category"]).select(
        "product_category", money_total("sales").alias("total_sales")
    )
    return _mark_extremes(t, "total_sales").orderBy(F.col("total_sales").desc_nulls_last(), "product_category")


CATEGORY_PERFORMANCE_SQL = f"""
WITH {SALES_ROWS_SQL}, t AS (
  SELECT product_category, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales FROM sales GROUP BY 1
)
SELECT product_category, total_sales,
       COALESCE(total_sales = MAX(total_sales) OVER (), FALSE) AS is_highest,
       COALESCE(total_sales = MIN(total_sales) OVER (), FALSE) AS is_lowest
FROM t ORDER BY total_sales DESC NULLS LAST, product_category
"""


def sales_vs_profit(wh: Warehouse, margin: Decimal = DEFAULT_MARGIN, by: list[str] | None = None) -> DataFrame:
    """Sales beside profit, per year unless another grain is given."""
    grain = ["year"] if by is None else list(by)
    t = star_totals(wh, grain)
    return t.select(
        *grain, money_total("sales").alias("total_sales"), profit("sales", margin).alias("total_profit")
    ).orderBy(*grain)


SALES_VS_PROFIT_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT CAST(year(sale_day) AS INT) AS year, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(ROUND(SUM(total_amount) * 0.35, 2) AS DECIMAL(38,2)) AS total_profit
FROM sales GROUP BY 1 ORDER BY 1
"""


def _selected(values: str, full: Column) -> Column:
    """A slicer list, or every possible value when the list is NULL."""
    return F.when(F.col(values).isNull(), full).otherwise(F.col(values))


def dashboard_cards(wh: Warehouse, selections: DataFrame, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """Headline cards of the filtered sales for every saved slicer selection.

    The fact is summed once by (date_key, product_key), a table bounded by
    days × categories.  Each selection's months are exploded (a NULL list
    means all twelve) and equi-joined on month, then its day and category lists
    filter the joined rows, so no selection is crossed with the fact.  A NULL
    list keeps everything, an empty list nothing, and a NULL element matches
    nothing.
    """
    cells = star_totals(wh, ["month", "day", "product_category"])
    month_picks = selections.select(
        "selection_id",
        "days",
        "categories",
        F.explode(F.array_distinct(_selected("months", F.sequence(F.lit(1), F.lit(12))))).alias("month"),
    )
    kept = cells.join(month_picks, "month").where(
        (F.col("days").isNull() | F.array_contains("days", F.col("day")))
        & (F.col("categories").isNull() | F.array_contains("categories", F.col("product_category")))
    )
    totals = kept.groupBy("selection_id").agg(
        F.sum("units").alias("total_quantity_sold"),
        F.sum("transactions").alias("total_transactions"),
        F.sum("sales").alias("sales"),
    )
    return (
        selections.select("selection_id")
        .join(totals, "selection_id", "left")
        .select(
            "selection_id",
            F.col("total_quantity_sold").cast("bigint"),
            F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
            money_total("sales").alias("total_sales"),
            profit("sales", margin).alias("total_profit"),
        )
    )


def refresh_dashboard(
    wh: Warehouse, selections: DataFrame, path: str, margin: Decimal = DEFAULT_MARGIN
) -> DataFrame:
    """Store every saved selection's cards at ``path``, replacing the last refresh."""
    write_table(dashboard_cards(wh, selections, margin), path)
    return wh.fact.sparkSession.read.parquet(path).orderBy("selection_id")


REFRESH_DASHBOARD_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT s.selection_id,
       CAST(SUM(r.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(COUNT(r.transaction_id) AS BIGINT) AS total_transactions,
       CAST(SUM(r.total_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(ROUND(SUM(r.total_amount) * 0.35, 2) AS DECIMAL(38,2)) AS total_profit
FROM slicer_selections s
LEFT JOIN sales r
  ON (s.months IS NULL OR list_contains(s.months, month(r.sale_day)))
 AND (s.categories IS NULL OR list_contains(s.categories, r.product_category))
 AND (s.days IS NULL OR list_contains(s.days, day(r.sale_day)))
GROUP BY s.selection_id ORDER BY s.selection_id
"""
