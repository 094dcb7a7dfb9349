"""The warehouse's data-quality checks and staging inspections.

Each check returns its offending rows; ``run_quality_checks`` runs them all on
one build, stores every check's rows for review and reports their counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import sale_day
from tillstar.functions.rows import any_missing, missing_names
from tillstar.operators import integrity
from tillstar.operators.sizing import grouped_by_task
from tillstar.operators.skew import split_join
from tillstar.operators.unique_sets import distinct_rows, minimal_unique_sets
from tillstar.plans.star import Warehouse
from tillstar.schemas import CUSTOMER_ATTRIBUTES, FACT_COLUMNS, STAGING_COLUMNS
from tillstar.sources.tables import write_table

FACT_KEYS = ["customer_key", "product_key", "date_key"]


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids (exact text, NULL as one id) owning more than one member."""
    return integrity.duplicates(customers, ["customer_id"])


def duplicate_products(products: DataFrame) -> DataFrame:
    """Categories owning more than one product member."""
    return integrity.duplicates(products, ["product_category"])


def duplicate_date_keys(dates: DataFrame) -> DataFrame:
    """Date keys held by more than one date member."""
    return integrity.duplicates(dates, ["date_key"])


def duplicate_full_dates(dates: DataFrame) -> DataFrame:
    """Calendar days owning more than one date member."""
    return integrity.duplicates(dates, ["full_date"])


def null_foreign_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with a missing customer, product or date key."""
    return integrity.null_keys(fact, FACT_KEYS).select(FACT_COLUMNS)


def orphan_customer_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose customer key has no customer member."""
    return integrity.orphans(wh.fact, wh.customers, "customer_key", ["sales_id"])


def orphan_product_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose product key has no product member."""
    return integrity.orphans(wh.fact, wh.products, "product_key", ["sales_id"])


def orphan_date_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose date key has no date member."""
    return integrity.orphans(wh.fact, wh.dates, "date_key", ["sales_id"])


def fact_key_violations(fact: DataFrame) -> DataFrame:
    """Duplicate or NULL ``sales_id`` values of the fact."""
    return integrity.key_violations(fact, ["sales_id"])


def unmatched_staging_rows(stg: DataFrame) -> DataFrame:
    """Staged rows that miss the fact, with the names of their NULL attributes."""
    return stg.where(any_missing()).select(*STAGING_COLUMNS, missing_names().alias("missing"))


def staging_exact_duplicates(stg: DataFrame) -> DataFrame:
    """Staged rows imported more than once, NULL equal to NULL, with their copies."""
    return integrity.duplicates(grouped_by_task(stg, STAGING_COLUMNS), STAGING_COLUMNS, "copies")


def customer_versions(stg: DataFrame) -> DataFrame:
    """Every recorded (gender, age) version of customers that have several.

    Versions per customer come from a second aggregation joined back, not a
    window over the customer, so a customer with very many rows (such as the
    guest id) is combined map-side instead of landing whole on one task.
    """
    pairs = (
        stg.where(F.col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_ATTRIBUTES)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(sale_day("sale_date")).alias("first_day"),
            F.max(sale_day("sale_date")).alias("last_day"),
        )
    )
    versions = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    return pairs.join(versions, "customer_id").select(
        *CUSTOMER_ATTRIBUTES, "row_count", "first_day", "last_day", "versions"
    )


def merge_duplicate_customers(wh: Warehouse) -> Warehouse:
    """Merge customer members sharing an id into the lowest-keyed member."""
    customers, fact = integrity.merge_duplicates(wh.customers, wh.fact, "customer_key", ["customer_id"])
    return Warehouse(customers, wh.products, wh.dates, fact)


KEY_CHECKS = ["null_foreign_keys", "orphan_customer_keys", "orphan_product_keys", "orphan_date_keys"]


def failed_key_checks(wh: Warehouse) -> DataFrame:
    """Fact rows with a NULL or unmatched key, once for each of ``KEY_CHECKS`` they fail.

    All four checks share one pass over the fact.
    """
    marked = wh.fact
    for key, members in zip(FACT_KEYS, [wh.customers, wh.products, wh.dates]):
        marked = split_join(marked, members.select(key).distinct().withColumn(f"{key}_known", F.lit(True)), [key], "left")
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FACT_KEYS])
    failed = [has_null, *[F.col(f"{key}_known").isNull() for key in FACT_KEYS]]
    names = F.array_compact(F.array(*[F.when(f, F.lit(name)) for name, f in zip(KEY_CHECKS, failed)]))
    return marked.withColumn("check_name", F.explode(names)).select(*FACT_COLUMNS, "check_name")


def candidate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The smallest column sets that identify a row of each table, as candidates for its primary key.

    Repeated rows count once, and ``repeated_rows`` says how many there are.
    ``has_nulls`` marks sets that a primary key can't be, because one of their columns
    holds NULL.
    """
    found = []
    for name, df in tables.items():
        filled = df.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(f"n_{i}") for i, c in enumerate(df.columns))).first()
        nulls = {c for i, c in enumerate(df.columns) if filled[f"n_{i}"] < filled.rows}
        rows = distinct_rows(df)
        repeated = filled.rows - rows.count()
        found += [(name, ",".join(s), len(s), bool(nulls & set(s)), repeated) for s in minimal_unique_sets(rows, distinct=True)]
    schema = "table_name string, key_columns string, column_count int, has_nulls boolean, repeated_rows bigint"
    return next(iter(tables.values())).sparkSession.createDataFrame(found, schema)


def run_quality_checks(wh: Warehouse, stg: DataFrame, location: str) -> DataFrame:
    """Store each check's offending rows under ``location`` and count them.

    The key checks' rows go to ``fact_keys``, in one folder per failed check;
    every other check has a folder of its own name.  Returns ``check_name,
    failing_rows`` with one row per check, zeros included.  Counts are read
    back from the stored rows.
    """
    spark = wh.fact.sparkSession
    keys = failed_key_checks(wh)
    write_table(keys, f"{location}/fact_keys", partition_by=["check_name"])
    stored = spark.read.schema(keys.schema).parquet(f"{location}/fact_keys")
    counts = dict.fromkeys(KEY_CHECKS, 0) | {r.check_name: r["count"] for r in stored.groupBy("check_name").count().collect()}
    others = {
        "duplicate_customers": duplicate_customers(wh.customers),
        "duplicate_products": duplicate_products(wh.products),
        "duplicate_date_keys": duplicate_date_keys(wh.dates),
        "duplicate_full_dates": duplicate_full_dates(wh.dates),
        "fact_key_violations": fact_key_violations(wh.fact),
        "unmatched_staging_rows": unmatched_staging_rows(stg),
    }
    for name, rows in others.items():
        write_table(rows, f"{location}/{name}")
        counts[name] = spark.read.parquet(f"{location}/{name}").count()
    return spark.createDataFrame(list(counts.items()), "check_name string, failing_rows bigint")


# DuckDB statements of the checks on an undamaged build, from staging.
_STAGING_KEY = (
    "transaction_id, sale_date, customer_id, gender, age, product_category, "
    "quantity, price_per_unit, total_amount"
)

DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT customer_id, gender, age FROM stg_sales)
GROUP BY customer_id HAVING COUNT(*) > 1
"""

DUPLICATE_DATE_KEYS_SQL = """
WITH d AS (
  SELECT ROW_NUMBER() OVER (ORDER BY full_date NULLS FIRST) AS date_key
  FROM (SELECT DISTINCT CAST(sale_date AS DATE) AS full_date FROM stg_sales)
)
SELECT CAST(date_key AS BIGINT) AS date_key, CAST(COUNT(*) AS BIGINT) AS row_count
FROM d GROUP BY date_key HAVING COUNT(*) > 1
"""

UNMATCHED_STAGING_ROWS_SQL = f"""
SELECT {_STAGING_KEY},
       concat_ws(',',
         CASE WHEN customer_id IS NULL THEN 'customer_id' END,
         CASE WHEN gender IS NULL THEN 'gender' END,
         CASE WHEN age IS NULL THEN 'age' END,
         CASE WHEN product_category IS NULL THEN 'product_category' END,
         CASE WHEN sale_date IS NULL THEN 'sale_date' END) AS missing
FROM stg_sales
WHERE customer_id IS NULL OR gender IS NULL OR age IS NULL OR product_category IS NULL OR sale_date IS NULL
"""

STAGING_EXACT_DUPLICATES_SQL = f"""
SELECT {_STAGING_KEY}, CAST(COUNT(*) AS BIGINT) AS copies
FROM stg_sales GROUP BY ALL HAVING COUNT(*) > 1
"""

CUSTOMER_VERSIONS_SQL = """
WITH pairs AS (
  SELECT customer_id, gender, age, CAST(COUNT(*) AS BIGINT) AS row_count,
         MIN(CAST(sale_date AS DATE)) AS first_day, MAX(CAST(sale_date AS DATE)) AS last_day
  FROM stg_sales WHERE customer_id IS NOT NULL GROUP BY customer_id, gender, age
)
SELECT *, CAST(COUNT(*) OVER (PARTITION BY customer_id) AS BIGINT) AS versions
FROM pairs QUALIFY versions > 1
"""

RUN_QUALITY_CHECKS_SQL = f"""
WITH dup AS (
  SELECT customer_id FROM (SELECT DISTINCT customer_id, gender, age FROM stg_sales)
  GROUP BY customer_id HAVING COUNT(*) > 1
), unmatched AS (
  SELECT * FROM stg_sales
  WHERE customer_id IS NULL OR gender IS NULL OR age IS NULL OR product_category IS NULL OR sale_date IS NULL
)
SELECT 'duplicate_customers' AS check_name, CAST(COUNT(*) AS BIGINT) AS failing_rows FROM dup
UNION ALL SELECT 'duplicate_products', 0
UNION ALL SELECT 'duplicate_date_keys', 0
UNION ALL SELECT 'duplicate_full_dates', 0
UNION ALL SELECT 'null_foreign_keys', 0
UNION ALL SELECT 'orphan_customer_keys', 0
UNION ALL SELECT 'orphan_product_keys', 0
UNION ALL SELECT 'orphan_date_keys', 0
UNION ALL SELECT 'fact_key_violations', 0
UNION ALL SELECT 'unmatched_staging_rows', COUNT(*) FROM unmatched
"""


def amount_mismatches(stg: DataFrame) -> DataFrame:
    """Staged lines whose charged amount differs from quantity × unit price.

    The product is computed exactly in decimals; lines with a NULL among the
    three values are not listed.
    """
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("price_per_unit")).cast("decimal(38,2)")
    rows = stg.where(
        F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull() & F.col("total_amount").isNotNull()
    ).withColumn("expected_amount", expected)
    return rows.where(F.col("total_amount") != F.col("expected_amount")).select(
        *STAGING_COLUMNS,
        "expected_amount",
        (F.col("total_amount") - F.col("expected_amount")).cast("decimal(38,2)").alias("difference"),
    )


AMOUNT_MISMATCHES_SQL = f"""
SELECT {_STAGING_KEY}, CAST(quantity * price_per_unit AS DECIMAL(38,2)) AS expected_amount,
       CAST(total_amount - CAST(quantity * price_per_unit AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS difference
FROM stg_sales
WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> CAST(quantity * price_per_unit AS DECIMAL(38,2))
"""
