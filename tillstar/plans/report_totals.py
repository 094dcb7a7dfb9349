"""Sales reports kept current by adding each load's share.

A load's sales are summed once, into two small tables: by day, category, gender and age
band, and by customer.  Sums and counts of loads can be added up, so every report comes
from these tables however many loads there are, and no earlier sale is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.bands import age_group
from tillstar.functions.calendar import day_name, month_name, sale_day
from tillstar.functions.money import money_total
from tillstar.functions.rows import all_present
from tillstar.operators.star_agg import MEASURES
from tillstar.plans.reports import AGE_GROUP_SQL, SALES_ROWS_SQL
from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.storage import ensure_checkpoint_dir, path_exists
from tillstar.sources.tables import replace_partitions

CELLS, CUSTOMERS, LOADS = "cells", "customers", "_loads"
_SUMS = "sales decimal(38,2), units bigint, transactions bigint, load_id int"
_SCHEMAS = {
    CELLS: f"full_date date, product_category string, gender string, age_group string, {_SUMS}",
    CUSTOMERS: f"customer_id string, gender string, {_SUMS}",
    LOADS: "applied boolean, load_id int",
}


def _stored(spark: SparkSession, location: str, table: str) -> DataFrame:
    path = f"{location}/{table}"
    return spark.read.schema(_SCHEMAS[table]).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _SCHEMAS[table])


def add_loads(lines: DataFrame, location: str) -> int:
    """Add the totals of loads that are not in yet; return how many there were.

    ``lines`` holds the nine staging columns and ``load_id``.  A load is recorded after
    its totals, so one that was broken off is simply summed again.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    pending = lines.join(_stored(spark, location, LOADS).select("load_id"), "load_id", "left_anti")
    loads = pending.select("load_id").distinct().checkpoint()
    added = loads.count()
    if not added:
        return 0
    sales = pending.where(all_present()).withColumn("full_date", sale_day("sale_date")).withColumn("age_group", age_group("age"))
    for table, by in ((CELLS, ["full_date", "product_category", "gender", "age_group"]), (CUSTOMERS, ["customer_id", "gender"])):
        totals = sales.groupBy("load_id", *by).agg(*(total().alias(name) for name, total in MEASURES.items()))
        totals = totals.withColumn("sales", money_total("sales"))
        replace_partitions(totals, f"{location}/{table}", ["load_id"])
    replace_partitions(loads.select(F.lit(True).alias("applied"), "load_id"), f"{location}/{LOADS}", ["load_id"])
    return added


def _report(name: str, first: Column | str | None = None, second: Column | str | None = None) -> Column:
    text = lambda c: F.lit(None).cast("string") if c is None else (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.struct(F.lit(name).alias("report"), text(first).alias("group_1"), text(second).alias("group_2"))


def _add_up(parts: DataFrame, by: list[str]) -> DataFrame:
    return parts.groupBy(*by).agg(
        money_total(F.sum("sales")).alias("total_sales"),
        F.sum("units").alias("total_quantity"),
        F.sum("transactions").alias("transactions"),
    )


def report_totals(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Every report's groups over all loads: ``report, group_1, group_2`` and their totals.

    ``average_sale`` is one group, and ``top_customers`` holds the ``top`` customers.
    """
    done = _stored(spark, location, LOADS).select("load_id")
    cells = _stored(spark, location, CELLS).join(done, "load_id", "left_semi")
    day = F.col("full_date")
    reports = F.array(
        _report("sales_by_category", "product_category"),
        _report("monthly_sales_trend", F.year(day), F.month(day)),
        _report("average_sale"),
        _report("daily_sales", day),
        _report("sales_by_gender", "gender"),
        _report("sales_by_age_group", "age_group"),
        _report("category_sales_by_month", F.month(day), "product_category"),
        _report("sales_by_weekday", day_name(day)),
        _report("sales_by_month_and_weekday", month_name(day), day_name(day)),
    )
    groups = ["report", "group_1", "group_2"]
    by_cell = _add_up(cells.select(F.explode(reports).alias("r"), "sales", "units", "transactions").select("r.*", "sales", "units", "transactions"), groups)
    customers = _stored(spark, location, CUSTOMERS).join(done, "load_id", "left_semi")
    sums = ["total_sales", "total_quantity", "transactions"]
    by_customer = _add_up(customers, ["customer_id", "gender"]).select(_report("sales_by_customer", "customer_id", "gender").alias("r"), *sums)
    best = _add_up(customers, ["customer_id"]).orderBy(F.desc_nulls_last("total_sales"), "customer_id").limit(top)
    best = best.select(_report("top_customers", "customer_id").alias("r"), *sums)
    return by_cell.unionByName(by_customer.unionByName(best).select("r.*", *sums))


def refresh_sales_reports(stg: DataFrame, feed: DataFrame, location: str) -> DataFrame:
    """Apply the initial import as load 0 and each feed batch as a load of its number; return all reports."""
    initial = stg.select(*STAGING_COLUMNS, F.lit(0).alias("load_id"))
    add_loads(initial.unionByName(feed.select(*STAGING_COLUMNS, F.col("batch_no").alias("load_id"))), location)
    return report_totals(stg.sparkSession, location)


# DuckDB statement that recounts every report from all sales rows.
_GROUPS = {
    "sales_by_category": ("product_category", "NULL"),
    "sales_by_customer": ("customer_id", "gender"),
    "monthly_sales_trend": ("year(sale_day)", "month(sale_day)"),
    "average_sale": ("NULL", "NULL"),
    "daily_sales": ("sale_day", "NULL"),
    "sales_by_gender": ("gender", "NULL"),
    "sales_by_age_group": (AGE_GROUP_SQL, "NULL"),
    "category_sales_by_month": ("month(sale_day)", "product_category"),
    "sales_by_weekday": ("dayname(sale_day)", "NULL"),
    "sales_by_month_and_weekday": ("monthname(sale_day)", "dayname(sale_day)"),
}
_TOTALS = """CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
  COUNT(transaction_id) AS transactions"""
_ALL_LINES = SALES_ROWS_SQL.replace("FROM stg_sales", "FROM (SELECT * FROM stg_sales UNION ALL SELECT * EXCLUDE (batch_no, received_at, file_name) FROM sales_feed)")
REFRESH_SALES_REPORTS_SQL = f"WITH {_ALL_LINES}" + "UNION ALL".join(
    f"""
SELECT '{name}' AS report, CAST({a} AS VARCHAR) AS group_1, CAST({b} AS VARCHAR) AS group_2, {_TOTALS}
FROM sales GROUP BY ALL
"""
    for name, (a, b) in _GROUPS.items()
) + f"""
UNION ALL SELECT * FROM (
  SELECT 'top_customers', customer_id, NULL, {_TOTALS} FROM sales GROUP BY customer_id
  ORDER BY total_sales DESC NULLS LAST, customer_id LIMIT 10)
"""
