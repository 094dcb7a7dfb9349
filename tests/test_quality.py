"""The shared pass of the key checks agrees with each check on its own."""

from __future__ import annotations

from collections import Counter

from tillstar.plans import quality
from tillstar.plans.star import Warehouse


def _damaged(spark) -> Warehouse:
    """A made-up warehouse whose fact has NULL keys, unmatched keys and a repeated row."""
    rows = [(1, 1, 1, 1), (2, None, 1, 1), (3, 9, 1, 1), (4, 9, 9, None), (5, 1, 9, 1), (5, 1, 9, 1), (6, None, None, None)]
    fact = spark.createDataFrame(rows, "sales_id long, customer_key long, product_key long, date_key long").selectExpr(
        "sales_id", "sales_id AS transaction_id", "date_key", "customer_key", "product_key",
        "1 AS quantity", "CAST(2 AS DECIMAL(10,2)) AS price_per_unit", "CAST(2 AS DECIMAL(10,2)) AS total_amount",
    )
    customers = spark.sql("SELECT 1L AS customer_key, 'a' AS customer_id, 'Male' AS gender, 30 AS age")
    products = spark.sql("SELECT 1L AS product_key, 'Toys' AS product_category")
    dates = spark.sql("SELECT 1L AS date_key, DATE'2023-01-01' AS full_date")
    return Warehouse(customers, products, dates, fact)


def test_one_pass_finds_what_each_key_check_finds(spark):
    wh = _damaged(spark)
    got = Counter((r.check_name, r.sales_id) for r in quality.failed_key_checks(wh).collect())
    alone = {
        "null_foreign_keys": quality.null_foreign_keys(wh.fact),
        "orphan_customer_keys": quality.orphan_customer_keys(wh),
        "orphan_product_keys": quality.orphan_product_keys(wh),
        "orphan_date_keys": quality.orphan_date_keys(wh),
    }
    assert got == Counter((name, r.sales_id) for name, rows in alone.items() for r in rows.collect())
    assert got["orphan_product_keys", 5] == 2


def test_failing_rows_are_stored_and_counted(spark, tmp_path):
    wh = _damaged(spark)
    stg = spark.createDataFrame(
        [], "transaction_id long, sale_date timestamp, customer_id string, gender string, age int, "
        "product_category string, quantity int, price_per_unit decimal(10,2), total_amount decimal(10,2)"
    )
    got = {r.check_name: r.failing_rows for r in quality.run_quality_checks(wh, stg, str(tmp_path / "checks")).collect()}
    assert len(got) == 10
    assert got["null_foreign_keys"] == 3 and got["orphan_customer_keys"] == 4
    assert got["orphan_product_keys"] == 4 and got["orphan_date_keys"] == 2
    assert got["fact_key_violations"] == 1 and got["duplicate_customers"] == 0
    assert spark.read.parquet(str(tmp_path / "checks" / "fact_keys")).count() == 13
