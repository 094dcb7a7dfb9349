"""The warehouse's reports over the star schema.

Every report sums the fact over attributes of its dimensions through
``star_totals``: the fact is pre-aggregated by surrogate key, so only one row
per key crosses a join.  Money totals are DECIMAL(38,2).  Descending sorts
break ties by the group keys, ascending, and put NULL totals last.

Each ``*_SQL`` constant states the same result in DuckDB SQL straight from the
staging table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_total, share, truncated_average
from tillstar.functions.rows import all_present, loose_text
from tillstar.operators.skew import split_join
from tillstar.operators.star_agg import star_totals
from tillstar.plans.star import Warehouse

# DuckDB view of the lines that reach the fact: every joining attribute present.
SALES_ROWS_SQL = """
sales AS (
  SELECT *, CAST(sale_date AS DATE) AS sale_day
  FROM stg_sales
  WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
    AND product_category IS NOT NULL AND sale_date IS NOT NULL
)"""


def _desc_total(total: str, *keys: str) -> list:
    return [F.col(total).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def _ranked(df: DataFrame, total: str, keys: list[str]) -> DataFrame:
    return df.orderBy(*_desc_total(total, *keys))


def _sales(wh: Warehouse, by: list[str], name: str = "total_sales") -> DataFrame:
    return star_totals(wh, by).select(*by, money_total("sales").alias(name))


def sales_by_category(wh: Warehouse) -> DataFrame:
    """Sales per product category, largest first."""
    return _ranked(_sales(wh, ["product_category"]), "total_sales", ["product_category"])


SALES_BY_CATEGORY_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT product_category, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY product_category
ORDER BY total_sales DESC NULLS LAST, product_category NULLS FIRST
"""


def sales_by_customer(wh: Warehouse) -> DataFrame:
    """Sales per (customer id, gender), ages pooled, largest first."""
    return _ranked(_sales(wh, ["customer_id", "gender"]), "total_sales", ["customer_id", "gender"])


SALES_BY_CUSTOMER_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT customer_id, gender, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY customer_id, gender
ORDER BY total_sales DESC NULLS LAST, customer_id, gender
"""


def monthly_sales_trend(wh: Warehouse) -> DataFrame:
    """Sales per calendar month, in time order."""
    return _sales(wh, ["month", "year"]).orderBy("year", "month")


MONTHLY_SALES_TREND_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT CAST(month(sale_day) AS INT) AS month, CAST(year(sale_day) AS INT) AS year,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1, 2 ORDER BY year, month
"""


def average_sale(wh: Warehouse) -> DataFrame:
    """Transaction count (non-NULL ids, not distinct) and sales per transaction.

    The average is cut toward zero to 6 decimals; it is NULL when the count is
    0 or the total is NULL.
    """
    t = star_totals(wh, [])
    return t.select(
        F.col("transactions").alias("number_of_transactions"),
        truncated_average("sales", "transactions").alias("average_sales_per_transaction"),
    )


AVERAGE_SALE_SQL = f"""
WITH {SALES_ROWS_SQL}, t AS (
  SELECT COUNT(transaction_id) AS n, SUM(total_amount) AS s FROM sales
)
SELECT CAST(n AS BIGINT) AS number_of_transactions,
       CAST(CAST((CAST(s * 100 AS HUGEINT) * 10000) // NULLIF(n, 0) AS DECIMAL(38,0))
            * CAST(0.000001 AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS average_sales_per_transaction
FROM t
"""


def daily_sales(wh: Warehouse) -> DataFrame:
    """Sales and units per day, in time order."""
    t = star_totals(wh, ["full_date"])
    return t.select(
        "full_date",
        money_total("sales").alias("total_sales"),
        F.col("units").alias("total_quantity_sold"),
    ).orderBy("full_date")


DAILY_SALES_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT sale_day AS full_date, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
FROM sales GROUP BY 1 ORDER BY 1
"""


def top_customers(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest sales, grouped by customer id alone."""
    return _ranked(_sales(wh, ["customer_id"]), "total_sales", ["customer_id"]).limit(n)


TOP_CUSTOMERS_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT customer_id, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY customer_id
ORDER BY total_sales DESC NULLS LAST, customer_id LIMIT 10
"""


def sales_by_gender(wh: Warehouse) -> DataFrame:
    """Sales per recorded gender, exact text, largest first."""
    return _ranked(_sales(wh, ["gender"]), "total_sales", ["gender"])


SALES_BY_GENDER_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT gender, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY gender ORDER BY total_sales DESC NULLS LAST, gender
"""

# DuckDB spelling of the age bands.
AGE_GROUP_SQL = """CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
         WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
         ELSE '50+' END"""


def sales_by_age_group(wh: Warehouse) -> DataFrame:
    """Sales per age band, largest first."""
    return _ranked(_sales(wh, ["age_group"]), "total_sales", ["age_group"])


SALES_BY_AGE_GROUP_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT {AGE_GROUP_SQL} AS age_group, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, age_group
"""


def category_sales_by_month(wh: Warehouse) -> DataFrame:
    """Sales per month number and category, all years pooled."""
    t = _sales(wh, ["month", "product_category"], "monthly_sales")
    return t.orderBy(F.col("month"), *_desc_total("monthly_sales", "product_category"))


CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT CAST(month(sale_day) AS INT) AS month, product_category,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS monthly_sales
FROM sales GROUP BY 1, 2 ORDER BY month, monthly_sales DESC NULLS LAST, product_category
"""


def sales_by_weekday(wh: Warehouse) -> DataFrame:
    """Every weekday ranked by sales."""
    return _ranked(_sales(wh, ["day_name"]), "total_sales", ["day_name"])


SALES_BY_WEEKDAY_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT dayname(sale_day) AS day_name, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, day_name
"""


def sales_by_month_and_weekday(wh: Warehouse) -> DataFrame:
    """Sales per month name and weekday, years pooled, sorted alphabetically."""
    return _sales(wh, ["month_name", "day_name"]).orderBy("month_name", "day_name")


SALES_BY_MONTH_AND_WEEKDAY_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT monthname(sale_day) AS month_name, dayname(sale_day) AS day_name,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1, 2 ORDER BY month_name, day_name
"""


def sales_by_category_loose_collation(wh: Warehouse) -> DataFrame:
    """Sales per category when case and trailing spaces are ignored."""
    per_product = star_totals(wh, ["product_category"])
    t = per_product.groupBy(loose_text("product_category").alias("category_norm")).agg(
        money_total(F.sum("sales")).alias("total_sales")
    )
    return _ranked(t, "total_sales", ["category_norm"])


SALES_BY_CATEGORY_LOOSE_COLLATION_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT regexp_replace(lower(product_category), ' +$', '') AS category_norm,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, category_norm
"""


def year_over_year_monthly_sales(wh: Warehouse) -> DataFrame:
    """Monthly sales beside the same month a year earlier, with growth.

    The monthly table has one row per month with sales, so the self-join
    runs on a small, bounded input.
    """
    monthly = _sales(wh, ["year", "month"])
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("total_sales").alias("prior_year_sales")
    )
    joined = monthly.join(prior, ["year", "month"], "left")
    growth = F.try_divide(
        (F.col("total_sales") - F.col("prior_year_sales")).cast("double"),
        F.nullif(F.col("prior_year_sales").cast("double"), F.lit(0.0)),
    )
    return joined.select(
        "year", "month", "total_sales", "prior_year_sales", growth.alias("growth")
    ).orderBy("year", "month")


YEAR_OVER_YEAR_MONTHLY_SALES_SQL = f"""
WITH {SALES_ROWS_SQL}, m AS (
  SELECT CAST(year(sale_day) AS INT) AS year, CAST(month(sale_day) AS INT) AS month,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
  FROM sales GROUP BY 1, 2
)
SELECT m.year, m.month, m.total_sales, p.total_sales AS prior_year_sales,
       CAST(m.total_sales - p.total_sales AS DOUBLE) / NULLIF(CAST(p.total_sales AS DOUBLE), 0) AS growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
ORDER BY m.year, m.month
"""


def running_monthly_sales(wh: Warehouse) -> DataFrame:
    """Monthly sales with the year-to-date running total.

    The running window is partitioned by year over the monthly table, so each
    window holds at most twelve rows.
    """
    monthly = _sales(wh, ["year", "month"])
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "total_sales", money_total(F.sum("total_sales").over(ytd)).alias("year_to_date_sales")
    ).orderBy("year", "month")


RUNNING_MONTHLY_SALES_SQL = f"""
WITH {SALES_ROWS_SQL}, m AS (
  SELECT CAST(year(sale_day) AS INT) AS year, CAST(month(sale_day) AS INT) AS month,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
  FROM sales GROUP BY 1, 2
)
SELECT year, month, total_sales,
       CAST(SUM(total_sales) OVER (PARTITION BY year ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS year_to_date_sales
FROM m ORDER BY year, month
"""


def top_customers_by_category(wh: Warehouse, n: int = 3) -> DataFrame:
    """The ``n`` customers with the largest sales within each category.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so no task ever holds a whole category's customers.
    """
    t = _sales(wh, ["product_category", "customer_id"])
    w = Window.partitionBy("product_category").orderBy(*_desc_total("total_sales", "customer_id"))
    ranked = t.withColumn("customer_rank", F.row_number().over(w)).where(F.col("customer_rank") <= n)
    return ranked.select(
        "product_category", F.col("customer_rank").cast("int"), "customer_id", "total_sales"
    ).orderBy("product_category", "customer_rank")


TOP_CUSTOMERS_BY_CATEGORY_SQL = f"""
WITH {SALES_ROWS_SQL}, t AS (
  SELECT product_category, customer_id, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
  FROM sales GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category
            ORDER BY total_sales DESC NULLS LAST, customer_id) AS customer_rank
  FROM t
)
SELECT product_category, CAST(customer_rank AS INT) AS customer_rank, customer_id, total_sales
FROM r WHERE customer_rank <= 3 ORDER BY product_category, customer_rank
"""


def category_mix_by_age_group(wh: Warehouse) -> DataFrame:
    """Sales per age band and category, with each category's share of its band."""
    t = _sales(wh, ["age_group", "product_category"])
    band = Window.partitionBy("age_group")
    return t.select(
        "age_group",
        "product_category",
        "total_sales",
        share("total_sales", F.sum("total_sales").over(band)).alias("share_of_group"),
    ).orderBy("age_group", "product_category")


CATEGORY_MIX_BY_AGE_GROUP_SQL = f"""
WITH {SALES_ROWS_SQL}, t AS (
  SELECT {AGE_GROUP_SQL} AS age_group, product_category,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
  FROM sales GROUP BY 1, 2
)
SELECT age_group, product_category, total_sales,
       CAST(total_sales AS DOUBLE) / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY age_group) AS DOUBLE), 0)
         AS share_of_group
FROM t ORDER BY age_group, product_category
"""


def transaction_totals(stg: DataFrame) -> DataFrame:
    """One row per transaction of the sales lines: lines, units, amount, time, customers.

    Reads the staged lines because the fact keeps only the sale day, not its
    time.  Baskets are grouped by a partial aggregation; the distinct customer
    count is Spark's two-phase distinct aggregation, so no basket is gathered
    whole before it is combined.
    """
    lines = stg.where(all_present() & F.col("transaction_id").isNotNull())
    return lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        money_total(F.sum("total_amount")).alias("amount"),
        F.min("sale_date").alias("first_sale"),
        F.countDistinct("customer_id").alias("customer_ids"),
    )


TRANSACTION_TOTALS_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS amount, MIN(sale_date) AS first_sale,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_ids
FROM sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Customers still buying n months after their first purchase month.

    A customer (exact customer id; the guest id counts as one) belongs to the
    cohort of the first calendar month in which it has sales rows.  For each
    cohort and each later month offset with activity: the active customers,
    the cohort's size and their ratio.  Active months are first reduced to
    distinct (customer id, month) pairs, so a customer with many lines weighs
    no more than one with few.
    """
    ids = wh.customers.select("customer_key", "customer_id")
    months = wh.dates.select("date_key", (F.col("year") * 12 + F.col("month") - 1).alias("t"))
    dated = split_join(wh.fact.select("customer_key", "date_key"), months, ["date_key"])
    active = split_join(dated, ids, ["customer_key"]).select("customer_id", "t").distinct()
    first = active.groupBy("customer_id").agg(F.min("t").alias("t0"))
    offsets = active.join(first, "customer_id").select(
        "t0", (F.col("t") - F.col("t0")).alias("months_since_first")
    )
    counts = offsets.groupBy("t0", "months_since_first").agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per month offset: a cohort's window holds at most the months of history.
    started = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers")))
    return (
        counts.withColumn("cohort_size", started.over(Window.partitionBy("t0")))
        .select(
            F.floor(F.col("t0") / 12).cast("int").alias("cohort_year"),
            (F.col("t0") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_since_first").cast("int"),
            "active_customers",
            "cohort_size",
            share("active_customers", "cohort_size").alias("retention"),
        )
        .orderBy("cohort_year", "cohort_month", "months_since_first")
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {SALES_ROWS_SQL}, a AS (
  SELECT DISTINCT customer_id, year(sale_day) * 12 + month(sale_day) - 1 AS t FROM sales
), f AS (SELECT customer_id, MIN(t) AS t0 FROM a GROUP BY customer_id),
c AS (
  SELECT f.t0, a.t - f.t0 AS k, COUNT(*) AS n FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(c.t0 // 12 AS INT) AS cohort_year, CAST(c.t0 % 12 + 1 AS INT) AS cohort_month,
       CAST(c.k AS INT) AS months_since_first, CAST(c.n AS BIGINT) AS active_customers,
       CAST(s.n AS BIGINT) AS cohort_size, CAST(c.n AS DOUBLE) / s.n AS retention
FROM c JOIN c s ON s.t0 = c.t0 AND s.k = 0
ORDER BY cohort_year, cohort_month, months_since_first
"""


def returns_by_category(wh: Warehouse) -> DataFrame:
    """Returned units and refunded amounts per category, beside gross sales.

    A return is a sales line with a negative quantity (a NULL quantity is not
    one).  ``return_share`` is the refunded amount over the gross amount of
    the category's other lines.
    """
    lines = split_join(
        wh.fact.select("product_key", "quantity", "total_amount"), wh.products, ["product_key"]
    )
    back = F.coalesce(F.col("quantity") < 0, F.lit(False))
    t = lines.groupBy("product_category").agg(
        F.count(F.when(back, 1)).alias("return_lines"),
        F.coalesce(F.sum(F.when(back, -F.col("quantity").cast("bigint"))), F.lit(0)).alias("returned_units"),
        money_total(F.coalesce(F.sum(F.when(back, -F.col("total_amount"))), F.lit(0))).alias("refunded_amount"),
        money_total(F.sum(F.when(~back, F.col("total_amount")))).alias("gross_sales"),
    )
    return t.select("*", share("refunded_amount", "gross_sales").alias("return_share")).orderBy(
        F.col("refunded_amount").desc(), "product_category"
    )


RETURNS_BY_CATEGORY_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT product_category,
       CAST(COUNT(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_lines,
       CAST(COALESCE(SUM(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(SUM(-total_amount) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38,2)) AS refunded_amount,
       CAST(SUM(total_amount) FILTER (WHERE NOT (quantity < 0) OR quantity IS NULL) AS DECIMAL(38,2)) AS gross_sales,
       CAST(COALESCE(SUM(-total_amount) FILTER (WHERE quantity < 0), 0) AS DOUBLE)
         / NULLIF(CAST(SUM(total_amount) FILTER (WHERE NOT (quantity < 0) OR quantity IS NULL) AS DOUBLE), 0)
         AS return_share
FROM sales GROUP BY product_category ORDER BY refunded_amount DESC, product_category
"""


def basket_size_distribution(stg: DataFrame) -> DataFrame:
    """How many transactions have 1, 2, 3 … sales lines, with their average amount.

    Baskets come from ``transaction_totals``; the distribution is a second
    aggregation over one row per basket.
    """
    baskets = transaction_totals(stg)
    return (
        baskets.groupBy("lines")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_total(F.sum("amount")).alias("total_amount"),
            F.avg(F.col("amount").cast("double")).alias("average_amount"),
        )
        .orderBy("lines")
    )


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {SALES_ROWS_SQL}, b AS (
  SELECT transaction_id, COUNT(*) AS lines, SUM(total_amount) AS amount
  FROM sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT CAST(lines AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount, AVG(CAST(amount AS DOUBLE)) AS average_amount
FROM b GROUP BY lines ORDER BY lines
"""
