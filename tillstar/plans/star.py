"""Star-schema build: three dimensions and the sales fact from staging.

Each dimension keys the distinct values of its staging attributes; the fact
replaces a staged line's customer, category and date with those keys.  Text is
compared exactly and NULL equals nothing in the fact joins, so a staged line
with any NULL joining attribute misses the fact (``unmatched_staging_rows``
lists them).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import calendar_parts, sale_day
from tillstar.functions.rows import all_present, loose_text
from tillstar.operators.keys import dense_keys
from tillstar.operators.sizing import joined_by_task
from tillstar.operators.skew import split_join
from tillstar.schemas import (
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER_COLUMNS,
    DIM_DATE_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_COLUMNS,
)
from tillstar.sources.tables import register_table, write_table

# The order of the nine staging columns, with keys in place of the customer's and product's texts.
LINE_ORDER = ["transaction_id", "sale_date", "customer_key", "product_key", "quantity", "price_per_unit", "total_amount"]

TABLES = ["dim_customer", "dim_product", "dim_date", "fact_sales"]


@dataclass(frozen=True)
class Warehouse:
    """The star schema: three dimensions and the sales fact."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customers,
            "dim_product": self.products,
            "dim_date": self.dates,
            "fact_sales": self.fact,
        }


def dim_customer(stg: DataFrame) -> DataFrame:
    """One member per distinct (customer_id, gender, age), NULLs included.

    A customer whose recorded age or gender changes gets several members; the
    fact joins on all three attributes, so sales never fan out.
    """
    members = stg.select(*CUSTOMER_ATTRIBUTES).distinct()
    return dense_keys(members, "customer_key", CUSTOMER_ATTRIBUTES).select(DIM_CUSTOMER_COLUMNS)


def dim_product(stg: DataFrame) -> DataFrame:
    """One member per distinct product category, NULL included."""
    members = stg.select("product_category").distinct()
    return dense_keys(members, "product_key", ["product_category"]).select(DIM_PRODUCT_COLUMNS)


def dim_date(stg: DataFrame) -> DataFrame:
    """One member per observed sale day with its calendar parts and names."""
    days = stg.select(sale_day("sale_date").alias("full_date")).distinct()
    keyed = dense_keys(days, "date_key", ["full_date"])
    return keyed.select("date_key", "full_date", *calendar_parts("full_date")).select(DIM_DATE_COLUMNS)


def dim_product_loose_collation(stg: DataFrame) -> DataFrame:
    """Product classes under the equality that ignores case and trailing spaces.

    Returns ``product_key, category_norm, spellings, staging_rows``: the
    folded text, how many raw spellings fold into it (NULL counts as the one
    spelling of the NULL class, so the spellings sum to the members of the
    exact product dimension) and how many staged rows carry one of them.
    """
    classes = stg.groupBy(loose_text("product_category").alias("category_norm")).agg(
        (
            F.countDistinct("product_category")
            + F.max(F.col("product_category").isNull().cast("int"))
        ).alias("spellings"),
        F.count(F.lit(1)).alias("staging_rows"),
    )
    return dense_keys(classes, "product_key", ["category_norm"])


def sales_lines(stg: DataFrame) -> DataFrame:
    """The staged lines that reach the fact: all joining attributes present."""
    return stg.where(all_present())


def fact_sales(
    stg: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Replace each loadable staged line's attributes with dimension keys.

    ``sales_id`` numbers lines in the order of the nine staging columns;
    repeated lines each keep a row.  Measures are copied, never recomputed.
    Each dimension is broadcast only when its size allows.  Customers grow with the
    lines, so that join is dealt to as many tasks as the lines need.

    Dimension keys must ascend with their attributes, as those of ``dim_customer``
    and ``dim_product`` do.  The lines are then sorted by keys instead of texts.
    """
    lines = sales_lines(stg).withColumn("full_date", sale_day("sale_date"))
    joined = split_join(lines, products, ["product_category"])
    joined = split_join(joined, dates.select("date_key", "full_date"), ["full_date"])
    joined = joined_by_task(joined, customers, CUSTOMER_ATTRIBUTES)
    keyed = joined.select("sale_date", *FACT_COLUMNS[1:])
    return dense_keys(keyed, "sales_id", LINE_ORDER, ties=True, keep=FACT_COLUMNS[1:])


def build_star(stg: DataFrame) -> Warehouse:
    """The four warehouse tables, computed but not stored."""
    customers = dim_customer(stg)
    products = dim_product(stg)
    dates = dim_date(stg)
    return Warehouse(customers, products, dates, fact_sales(stg, customers, products, dates))


def store_warehouse(
    wh: Warehouse,
    location: str,
    namespace: str | None = None,
    mode: str = "overwrite",
) -> Warehouse:
    """Store the tables under ``location``, dimensions before the fact.

    With a ``namespace`` the tables are also named in the catalog.  Returns
    the warehouse read back from storage.
    """
    spark = wh.fact.sparkSession
    for name, df in wh.tables().items():
        write_table(df, f"{location}/{name}", mode=mode)
        if namespace:
            register_table(spark, namespace, name, f"{location}/{name}")
    return load_warehouse(spark, location)


def load_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The stored warehouse at ``location``."""
    tables = [spark.read.parquet(f"{location}/{name}") for name in TABLES]
    return Warehouse(*tables)


def one_spelling(stg: DataFrame, collation: str) -> DataFrame:
    """Staged lines in which texts that are equal under ``collation`` share one spelling, the smallest.

    Only distinct texts are compared; the lines take their spelling through a join.
    """
    lines = stg
    for c in ["customer_id", "gender", "product_category"]:
        alike = Window.partitionBy(F.collate(F.col(c), collation))
        kept = stg.where(F.col(c).isNotNull()).select(c).distinct().withColumn("__kept", F.min(c).over(alike))
        lines = split_join(lines, kept, [c], "left").withColumn(c, F.col("__kept")).drop("__kept")
    return lines.select(stg.columns)


def build_warehouse(
    stg: DataFrame,
    location: str,
    namespace: str | None = None,
    collation: str | None = None,
) -> tuple[Warehouse, DataFrame]:
    """Build, store and read back the star schema; also return row counts.

    Text is compared exactly unless a ``collation`` is given, such as
    ``UTF8_LCASE_RTRIM``, which ignores case and trailing spaces.

    The counts table has one row per table (``stg_sales`` and the four
    warehouse tables) with ``row_count``; the gap between ``stg_sales`` and
    ``fact_sales`` is the staged lines that miss the fact.
    """
    spark = stg.sparkSession
    lines = one_spelling(stg, collation) if collation else stg
    wh = store_warehouse(build_star(lines), location, namespace)
    counts = [("stg_sales", stg.count())] + [(n, df.count()) for n, df in wh.tables().items()]
    return wh, spark.createDataFrame(counts, "table_name string, row_count bigint")


# DuckDB statements of the star tables straight from staging, as independent
# statements of what the build computes.  ``STAR_SQL_CTES`` defines
# dim_customer (c), dim_product (p), dim_date (d) and fact_sales (f).
STAR_SQL_CTES = """
c AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, gender NULLS FIRST, age NULLS FIRST)
              AS BIGINT) AS customer_key, customer_id, gender, age
  FROM (SELECT DISTINCT customer_id, gender, age FROM stg_sales)
), p AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_category NULLS FIRST) AS BIGINT) AS product_key,
         product_category
  FROM (SELECT DISTINCT product_category FROM stg_sales)
), d AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY full_date NULLS FIRST) AS BIGINT) AS date_key, full_date,
         CAST(day(full_date) AS INT) AS day, CAST(month(full_date) AS INT) AS month,
         CAST(year(full_date) AS INT) AS year, dayname(full_date) AS day_name,
         monthname(full_date) AS month_name
  FROM (SELECT DISTINCT CAST(sale_date AS DATE) AS full_date FROM stg_sales)
), s AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY transaction_id NULLS FIRST, sale_date NULLS FIRST,
           customer_id NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, product_category NULLS FIRST,
           quantity NULLS FIRST, price_per_unit NULLS FIRST, total_amount NULLS FIRST) AS BIGINT) AS sales_id
  FROM stg_sales
  WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
    AND product_category IS NOT NULL AND sale_date IS NOT NULL
), f AS (
  SELECT s.sales_id, s.transaction_id, d.date_key, c.customer_key, p.product_key,
         s.quantity, s.price_per_unit, s.total_amount
  FROM s
  JOIN c ON s.customer_id = c.customer_id AND s.gender = c.gender AND s.age = c.age
  JOIN p ON s.product_category = p.product_category
  JOIN d ON CAST(s.sale_date AS DATE) = d.full_date
)"""

DIM_CUSTOMER_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM c ORDER BY customer_key"
DIM_PRODUCT_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM p ORDER BY product_key"
DIM_DATE_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM d ORDER BY date_key"
FACT_SALES_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM f ORDER BY sales_id"

DIM_PRODUCT_LOOSE_COLLATION_SQL = """
WITH k AS (
  SELECT regexp_replace(lower(product_category), ' +$', '') AS category_norm,
         CAST(COUNT(DISTINCT product_category) + MAX(CAST(product_category IS NULL AS INT)) AS BIGINT) AS spellings,
         CAST(COUNT(*) AS BIGINT) AS staging_rows
  FROM stg_sales GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY category_norm NULLS FIRST) AS BIGINT) AS product_key,
       category_norm, spellings, staging_rows
FROM k ORDER BY product_key
"""

BUILD_WAREHOUSE_SQL = f"""
WITH {STAR_SQL_CTES}
SELECT 'stg_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stg_sales
UNION ALL SELECT 'dim_customer', COUNT(*) FROM c
UNION ALL SELECT 'dim_product', COUNT(*) FROM p
UNION ALL SELECT 'dim_date', COUNT(*) FROM d
UNION ALL SELECT 'fact_sales', COUNT(*) FROM f
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH {STAR_SQL_CTES}, survivor AS (
  SELECT c.customer_key, MIN(c.customer_key) OVER (PARTITION BY c.customer_id) AS kept FROM c
)
SELECT f.sales_id, survivor.kept AS customer_key, f.total_amount
FROM f JOIN survivor USING (customer_key) ORDER BY f.sales_id
"""
