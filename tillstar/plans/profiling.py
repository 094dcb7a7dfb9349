"""Warehouse metadata: profile the stored tables and keep a history of snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.profile import catalog_tables, profile_columns, profile_sql, stamped
from tillstar.plans.star import STAR_SQL_CTES
from tillstar.sources.tables import write_table

METADATA_COLUMNS = [
    "table_name",
    "column_name",
    "data_type",
    "column_value_count",
    "created_date",
    "last_modified_date",
]


def refresh_metadata(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    metadata_path: str,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Append a stamped profile of ``tables`` to the metadata table; return it.

    Each run writes its snapshot as a new folder ``snapshot=<id>`` of the
    metadata table, so earlier snapshots are never rewritten and the table
    read as a whole holds the full history.  The metadata table itself is not
    profiled, since its counts would depend on when it is visited.
    """
    snapshot = stamped(profile_columns(spark, tables), as_of).select(METADATA_COLUMNS)
    leaf = f"{metadata_path}/snapshot={uuid.uuid4().hex}"
    write_table(snapshot, leaf)
    return spark.read.parquet(leaf).select(METADATA_COLUMNS)


def refresh_namespace_metadata(
    spark: SparkSession, namespace: str, metadata_path: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Profile every stored table of a catalog namespace into the metadata table.

    Temporary views and a table named ``dw_metadata`` are skipped.
    """
    return refresh_metadata(spark, catalog_tables(spark, namespace, skip=("dw_metadata",)), metadata_path, as_of)


def metadata_history(spark: SparkSession, metadata_path: str) -> DataFrame:
    """Every snapshot in the metadata table, with its ``snapshot`` id."""
    return spark.read.parquet(metadata_path)


# The input tables and their columns as read, for the DuckDB statement of
# their profile.
INPUT_TABLE_TYPES = {
    "stg_sales": [
        ("transaction_id", "bigint"),
        ("sale_date", "timestamp_ntz"),
        ("customer_id", "string"),
        ("gender", "string"),
        ("age", "int"),
        ("product_category", "string"),
        ("quantity", "int"),
        ("price_per_unit", "decimal(10,2)"),
        ("total_amount", "decimal(10,2)"),
    ],
    "sales_feed": [("batch_no", "int"), ("received_at", "timestamp_ntz"), ("file_name", "string")],
    "sales_export_text": [("record_no", "bigint"), ("file_name", "string")],
    "slicer_selections": [
        ("selection_id", "bigint"),
        ("selection_name", "string"),
        ("months", "array<int>"),
        ("categories", "array<string>"),
        ("days", "array<int>"),
        ("saved_at", "timestamp_ntz"),
    ],
}
INPUT_TABLE_TYPES["sales_feed"] += INPUT_TABLE_TYPES["stg_sales"]
INPUT_TABLE_TYPES["sales_export_text"] += [(c, "string") for c, _ in INPUT_TABLE_TYPES["stg_sales"]]

STAR_TABLE_TYPES = {
    "dim_customer": [("customer_key", "bigint"), ("customer_id", "string"), ("gender", "string"), ("age", "int")],
    "dim_product": [("product_key", "bigint"), ("product_category", "string")],
    "dim_date": [
        ("date_key", "bigint"),
        ("full_date", "date"),
        ("day", "int"),
        ("month", "int"),
        ("year", "int"),
        ("day_name", "string"),
        ("month_name", "string"),
    ],
    "fact_sales": [
        ("sales_id", "bigint"),
        ("transaction_id", "bigint"),
        ("date_key", "bigint"),
        ("customer_key", "bigint"),
        ("product_key", "bigint"),
        ("quantity", "int"),
        ("price_per_unit", "decimal(10,2)"),
        ("total_amount", "decimal(10,2)"),
    ],
}


def _star_profile_sql() -> str:
    named = ", ".join(
        f"{n} AS (SELECT * FROM {a})" for n, a in zip(STAR_TABLE_TYPES, ["c", "p", "d", "f"])
    )
    return f"""
WITH {STAR_SQL_CTES}, {named}
SELECT *, TIMESTAMP '2027-01-01 00:00:00' AS created_date, TIMESTAMP '2027-01-01 00:00:00' AS last_modified_date
FROM ({profile_sql(STAR_TABLE_TYPES)})
"""


REFRESH_METADATA_SQL = _star_profile_sql()

PROFILE_COLUMNS_SQL = profile_sql(INPUT_TABLE_TYPES)
