"""Table layouts for selective reads: date ranges, clustering and point lookups.

Spark's Parquet tables have no secondary indexes; the same purposes are served
by how the files are laid out.  A range-partitioned fact lets a date window
skip whole folders, a fact clustered on its join keys lets Parquet statistics
skip row groups, and a customer dimension sorted by id with a bloom filter
lets a point lookup skip almost everything.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import sale_day
from tillstar.operators.integrity import key_violations
from tillstar.operators.interleave import with_interleaved_order
from tillstar.operators.keys import dense_keys
from tillstar.operators.sizing import sized_partitions
from tillstar.operators.skew import split_join
from tillstar.plans.star import STAR_SQL_CTES, Warehouse
from tillstar.schemas import PARTITIONED_FACT_COLUMNS, WIDE_MONEY
from tillstar.sources.tables import release_name, write_table

# Range boundaries of the date-partitioned fact: the last days of 2021, 2022
# and 2023.  A boundary day belongs to the range on its right.
DEFAULT_BOUNDARIES = [dt.date(2021, 12, 31), dt.date(2022, 12, 31), dt.date(2023, 12, 31)]

# Target size of one laid-out file: large enough for efficient scans, small
# enough that statistics skip most of a table.
_FILE_BYTES = 256 * 2**20

# The fact's keys that filters use, and how many files a layout for all of them has at
# least: with four ranges of each key, a filter on one reads about a quarter of them.
FACT_KEYS = ["date_key", "product_key", "customer_key"]
LEAST_FILES = 96


def range_number(day: Column, boundaries: list[dt.date] = DEFAULT_BOUNDARIES) -> Column:
    """1 + the number of boundaries on or before ``day``; NULL for a NULL day."""
    expr = F.lit(1)
    for b in boundaries:
        expr = expr + (day >= F.lit(b)).cast("int")
    return expr.cast("int")


def range_of(day: dt.date, boundaries: list[dt.date] = DEFAULT_BOUNDARIES) -> int:
    """The range number of one day, computed on the driver for pruning."""
    return 1 + sum(1 for b in boundaries if day >= b)


def date_range_partition(
    df: DataFrame, column: str = "sale_date", boundaries: list[dt.date] = DEFAULT_BOUNDARIES
) -> DataFrame:
    """``df`` plus ``partition_no``, the date range of ``column``'s day."""
    return df.withColumn("partition_no", range_number(sale_day(column), boundaries))


def partitioned_fact(wh: Warehouse, boundaries: list[dt.date] = DEFAULT_BOUNDARIES) -> DataFrame:
    """The fact with its sale date, a DECIMAL(18,2) amount and its date range."""
    days = wh.dates.select("date_key", F.col("full_date").alias("sale_date"))
    joined = split_join(wh.fact, days, ["date_key"])
    return joined.select(
        F.col("sales_id").alias("factsales_key"),
        "customer_key",
        "product_key",
        "sale_date",
        "quantity",
        F.col("total_amount").cast(WIDE_MONEY).alias("total_amount"),
        range_number(F.col("sale_date"), boundaries).alias("partition_no"),
    )


def store_partitioned_fact(rows: DataFrame, path: str) -> DataFrame:
    """Store the date-partitioned fact, refusing keys that repeat or are NULL.

    The primary key is (factsales_key, sale_date); one aggregation over the
    key checks it before anything is written.
    """
    bad = key_violations(rows, ["factsales_key", "sale_date"])
    if bad.limit(1).count():
        raise ValueError("partitioned fact has duplicate or NULL (factsales_key, sale_date) keys")
    write_table(rows.select(PARTITIONED_FACT_COLUMNS), path, partition_by=["partition_no"])
    return read_partitioned_fact(rows.sparkSession, path)


def read_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(PARTITIONED_FACT_COLUMNS)


def read_date_window(
    spark: SparkSession,
    path: str,
    start: dt.date,
    end: dt.date,
    boundaries: list[dt.date] = DEFAULT_BOUNDARIES,
) -> DataFrame:
    """Rows of the stored partitioned fact with ``start <= sale_date <= end``.

    A date predicate alone prunes no partition folders, so the matching range
    numbers are derived from the window and added as a partition filter.
    """
    first, last = range_of(start, boundaries), range_of(end, boundaries)
    rows = read_partitioned_fact(spark, path)
    return rows.where(F.col("partition_no").between(first, last)).where(
        F.col("sale_date").between(F.lit(start), F.lit(end))
    )


def cluster_fact(fact: DataFrame, path: str, by: list[str] | None = None, files: int | None = None) -> DataFrame:
    """Store the fact clustered on ``by`` (date key, then product key).

    Range partitioning gives each file a narrow, contiguous key range, and the
    sort inside each file gives narrow row groups, so Parquet min/max
    statistics let a filter on the keys skip non-matching files and row
    groups.  The line's own key comes last, so that the many lines of one busy
    day and category can span several files.  Rows are unchanged.
    """
    keys = by or ["date_key", "product_key"]
    spark = fact.sparkSession
    n = files or sized_partitions(fact, _FILE_BYTES)
    laid_out = fact.repartitionByRange(n, *keys, "sales_id").sortWithinPartitions(*keys, "sales_id")
    write_table(laid_out, path)
    return spark.read.parquet(path)


def cluster_fact_all_keys(fact: DataFrame, path: str, keys: list[str] | None = None) -> DataFrame:
    """Store the fact so that a filter on any one of its three keys skips most files.

    Rows follow an order that takes the bits of all keys in turn, so each file covers a
    small part of every key's values.  Rows are unchanged.
    """
    keys = keys or FACT_KEYS
    n = max(LEAST_FILES, sized_partitions(fact, _FILE_BYTES))
    ordered = with_interleaved_order(fact, keys, "__order")
    laid_out = ordered.repartitionByRange(n, "__order", "sales_id").sortWithinPartitions("__order", "sales_id")
    write_table(laid_out.drop("__order"), path)
    return fact.sparkSession.read.parquet(path)


def files_per_filter(stored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """How many files of a stored table a filter on one value of each key reads, on average.

    A file is read if the value lies between the lowest and highest that it holds.  Each
    distinct value gets its rank, so a file's range tells how many values fall into it.
    """
    rows = []
    for key in keys or FACT_KEYS:
        ranked = dense_keys(stored.select(F.col(key).alias("value")).where("value IS NOT NULL").distinct(), "rank", ["value"])
        ends = stored.groupBy(F.input_file_name().alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
        low = ranked.select(F.col("value").alias("low"), F.col("rank").alias("low_rank"))
        high = ranked.select(F.col("value").alias("high"), F.col("rank").alias("high_rank"))
        spans = ends.join(low, "low", "left").join(high, "high", "left")
        spans = spans.select((F.col("high_rank") - F.col("low_rank") + 1).alias("reads"), F.lit(1).alias("file"), F.lit(0).alias("rank"))
        both = spans.unionByName(ranked.select(F.lit(0).alias("reads"), F.lit(0).alias("file"), "rank"))
        told = both.agg(F.max("rank").alias("key_values"), F.sum("file").alias("files"), F.sum("reads").alias("reads"))
        mean = F.try_divide(F.col("reads"), F.col("key_values")).alias("mean_files_read")
        rows.append(told.select(F.lit(key).alias("key_column"), "key_values", "files", mean))
    return reduce(DataFrame.unionByName, rows)


def bucket_fact(fact: DataFrame, table: str, path: str, buckets: int, by: list[str] | None = None) -> DataFrame:
    """Store the fact bucketed on its first key and sorted on all of ``by``.

    A join with another table bucketed the same way on that key needs no
    shuffle, and an equality filter on it reads one bucket.
    """
    keys = by or ["date_key", "product_key"]
    spark = fact.sparkSession
    release_name(spark, table)
    (
        fact.write.format("parquet")
        .bucketBy(buckets, keys[0])
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def store_customer_lookup(customers: DataFrame, path: str, files: int | None = None) -> None:
    """Store the customer dimension for point reads by ``customer_id``.

    Files hold contiguous id ranges, sorted, with a Parquet bloom filter on the
    id, so a lookup skips files and row groups by statistics and by filter.
    """
    spark = customers.sparkSession
    n = files or sized_partitions(customers, _FILE_BYTES)
    laid_out = customers.repartitionByRange(n, "customer_id").sortWithinPartitions("customer_id")
    write_table(laid_out, path, options={"parquet.bloom.filter.enabled#customer_id": "true"})


def lookup_customers(spark: SparkSession, path: str, ids: list[str]) -> DataFrame:
    """The stored customer members whose id equals one of ``ids`` exactly."""
    return spark.read.parquet(path).where(F.col("customer_id").isin(list(ids)))


def customer_lookup(customers: DataFrame, path: str, ids: list[str]) -> DataFrame:
    """Store the customers for point reads, then fetch the members of ``ids``."""
    store_customer_lookup(customers, path)
    return lookup_customers(customers.sparkSession, path, ids)


# DuckDB statements of the layouts' row content.
DATE_RANGE_PARTITION_SQL = """
SELECT *, CAST(1 + CAST(CAST(sale_date AS DATE) >= DATE '2021-12-31' AS INT)
                 + CAST(CAST(sale_date AS DATE) >= DATE '2022-12-31' AS INT)
                 + CAST(CAST(sale_date AS DATE) >= DATE '2023-12-31' AS INT) AS INT) AS partition_no
FROM stg_sales
"""

LOAD_PARTITIONED_FACT_SQL = f"""
WITH {STAR_SQL_CTES}, pf AS (
  SELECT f.sales_id AS factsales_key, f.customer_key, f.product_key, d.full_date AS sale_date,
         f.quantity, CAST(f.total_amount AS DECIMAL(18,2)) AS total_amount,
         CAST(1 + CAST(d.full_date >= DATE '2021-12-31' AS INT) + CAST(d.full_date >= DATE '2022-12-31' AS INT)
                + CAST(d.full_date >= DATE '2023-12-31' AS INT) AS INT) AS partition_no
  FROM f JOIN d USING (date_key)
)"""

PARTITIONED_FACT_SQL = LOAD_PARTITIONED_FACT_SQL + "\nSELECT * FROM pf"

PARTITIONED_FACT_WINDOW_SQL = (
    LOAD_PARTITIONED_FACT_SQL + "\nSELECT * FROM pf WHERE sale_date BETWEEN DATE '2022-12-25' AND DATE '2023-01-07'"
)

CLUSTER_FACT_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM f"

CUSTOMER_LOOKUP_SQL = f"""
WITH {STAR_SQL_CTES}
SELECT * FROM c WHERE customer_id IN ('GUEST', 'L0000000017', 'l0000000017', 'L0000000017 ', 'L9999999999')
"""
