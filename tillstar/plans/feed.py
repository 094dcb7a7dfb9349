"""The daily sales feed: delivery checks, re-sent lines and appending batches.

Appending keeps the warehouse consistent with applying batches one at a time,
in batch order, but computes all pending batches in one set-based pass: each
new member's first batch decides its key, so numbering ``(first batch,
natural key)`` from the current maximum gives exactly the keys a sequential
load would.  An appendable warehouse references its base warehouse in place
and keeps appended rows in tables partitioned by ``load_id``; a load writes
its own partitions with dynamic overwrite and is committed by a row in the
load log, so a rerun or a restart after a crash rewrites identical partitions
and never doubles a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.calendar import calendar_parts, sale_day
from tillstar.functions.money import money_total
from tillstar.functions.rows import all_present, any_missing, missing_names
from tillstar.operators.keys import dense_keys
from tillstar.operators.sizing import grouped_by_task
from tillstar.operators.skew import split_join
from tillstar.plans.star import Warehouse
from tillstar.schemas import (
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER_COLUMNS,
    DIM_DATE_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_COLUMNS,
    FEED_COLUMNS,
    STAGING_COLUMNS,
)
from tillstar.sources.storage import ensure_checkpoint_dir, path_exists
from tillstar.sources.tables import conform, replace_partitions


def feed_late_rows(feed: DataFrame, stg: DataFrame) -> DataFrame:
    """Feed lines that arrived more than a day after their sale.

    ``in_loaded_period`` marks sales on or before the last day the initial
    import covers; that day is one scalar aggregate applied as a literal.
    """
    last = stg.agg(F.max(sale_day("sale_date")).alias("d")).first().d
    days_late = F.datediff(sale_day("received_at"), sale_day("sale_date"))
    late = feed.where(F.col("sale_date").isNotNull() & (days_late > 1))
    return late.select(
        "batch_no",
        "file_name",
        "transaction_id",
        "sale_date",
        "received_at",
        days_late.cast("int").alias("days_late"),
        F.coalesce(sale_day("sale_date") <= F.lit(last).cast("date"), F.lit(False)).alias("in_loaded_period"),
    )


def feed_resent_rows(feed: DataFrame, stg: DataFrame) -> DataFrame:
    """Lines delivered more than once across the initial import and the feed.

    A line is the nine staging values, NULL equal to NULL.  Both tables are
    grouped together, in as many tasks as their size needs.
    """
    lines = feed.select(*STAGING_COLUMNS, "batch_no", F.lit(1).alias("fed")).unionByName(
        stg.select(*STAGING_COLUMNS, F.lit(None).cast("int").alias("batch_no"), F.lit(0).alias("fed"))
    )
    grouped = grouped_by_task(lines, STAGING_COLUMNS).groupBy(*STAGING_COLUMNS).agg(
        F.sum(1 - F.col("fed")).alias("staging_copies"),
        F.sum("fed").alias("feed_copies"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )
    result = grouped.where((F.col("feed_copies") >= 1) & (F.col("staging_copies") + F.col("feed_copies") >= 2))
    return result.select(
        *STAGING_COLUMNS,
        F.col("staging_copies").cast("bigint"),
        F.col("feed_copies").cast("bigint"),
        "first_batch",
        "last_batch",
    )


def feed_batch_summary(feed: DataFrame) -> DataFrame:
    """Per batch: rows, files, loadable, late and repeated lines.

    One grouping on all twelve columns counts copies of each distinct row;
    a second, on the batch, sums those counts, so the feed is read once.
    """
    late = F.col("sale_date").isNotNull() & (F.datediff(sale_day("received_at"), sale_day("sale_date")) > 1)
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        distinct_rows.groupBy("batch_no")
        .agg(
            F.sum("__copies").alias("rows_received"),
            F.countDistinct("file_name").alias("files"),
            F.sum(F.when(all_present(), F.col("__copies")).otherwise(0)).alias("loadable_rows"),
            F.sum(F.when(late, F.col("__copies")).otherwise(0)).alias("late_rows"),
            (F.sum("__copies") - F.count(F.lit(1))).alias("repeated_rows"),
        )
        .select(
            "batch_no",
            *[F.col(c).cast("bigint").alias(c) for c in ["rows_received", "files", "loadable_rows", "late_rows", "repeated_rows"]],
        )
        .orderBy("batch_no")
    )


def feed_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Store the feed lines that cannot load, by batch; return them with the reason.

    A line cannot load if a joining attribute is NULL; ``reason`` names these.  The
    lines of a batch replace what an earlier run stored for it.
    """
    aside = feed.where(any_missing()).select(*FEED_COLUMNS, missing_names().alias("reason"))
    replace_partitions(aside, path, ["batch_no"])
    return conform(feed.sparkSession.read.parquet(path), aside.schema)


def monthly_sales_with_feed(stg: DataFrame, feed: DataFrame) -> DataFrame:
    """Monthly sales split into the initial import's and the feed's share."""
    rows = stg.select(*STAGING_COLUMNS, F.lit(True).alias("__staged")).unionByName(
        feed.select(*STAGING_COLUMNS, F.lit(False).alias("__staged"))
    )
    day = sale_day("sale_date")
    monthly = (
        rows.where(all_present())
        .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.sum(F.when(F.col("__staged"), F.col("total_amount"))).alias("staging_sales"),
            F.sum(F.when(~F.col("__staged"), F.col("total_amount"))).alias("feed_sales"),
        )
    )
    both_missing = F.col("staging_sales").isNull() & F.col("feed_sales").isNull()
    total = F.when(~both_missing, F.coalesce("staging_sales", F.lit(0)) + F.coalesce("feed_sales", F.lit(0)))
    return monthly.select(
        "year",
        "month",
        money_total("staging_sales").alias("staging_sales"),
        money_total("feed_sales").alias("feed_sales"),
        money_total(total).alias("total_sales"),
    ).orderBy("year", "month")


# ---------------------------------------------------------------- appendable warehouse

LOG = "_loads"
BASE = "_base"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("fact_rows_added", T.LongType()),
        T.StructField("new_customers", T.LongType()),
        T.StructField("new_products", T.LongType()),
        T.StructField("new_dates", T.LongType()),
        T.StructField("first_sales_id", T.LongType()),
        T.StructField("last_sales_id", T.LongType()),
        T.StructField("max_customer_key", T.LongType()),
        T.StructField("max_product_key", T.LongType()),
        T.StructField("max_date_key", T.LongType()),
        T.StructField("max_sales_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
    ]
)
_MAXIMA = [
    ("max_customer_key", "customer_key", "new_customers"),
    ("max_product_key", "product_key", "new_products"),
    ("max_date_key", "date_key", "new_dates"),
    ("max_sales_id", "sales_id", "fact_rows_added"),
]

_TABLE_COLUMNS = {
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_product": DIM_PRODUCT_COLUMNS,
    "dim_date": DIM_DATE_COLUMNS,
    "fact_sales": FACT_COLUMNS + ["batch_no"],
}


def _schema_of(spark: SparkSession, table: str) -> T.StructType:
    empty = {
        "dim_customer": "customer_key bigint, customer_id string, gender string, age int",
        "dim_product": "product_key bigint, product_category string",
        "dim_date": "date_key bigint, full_date date, day int, month int, year int, day_name string, month_name string",
        "fact_sales": "sales_id bigint, transaction_id bigint, date_key bigint, customer_key bigint, "
        "product_key bigint, quantity int, price_per_unit decimal(10,2), total_amount decimal(10,2), batch_no int",
    }[table]
    return spark.createDataFrame([], empty + ", load_id bigint").schema


def _write_loads(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .format("parquet")
        .save(path)
    )


def load_log(spark: SparkSession, location: str) -> DataFrame:
    """Committed loads of an appendable warehouse, one row per ``load_id``."""
    path = f"{location}/{LOG}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _base_location(spark: SparkSession, location: str) -> str | None:
    path = f"{location}/{BASE}"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).first().location


def read_appendable(spark: SparkSession, location: str) -> Warehouse:
    """The committed contents of an appendable warehouse: its base plus committed loads.

    The base warehouse is read in place, never copied; appended loads live in
    ``load_id`` partitions and only those in the load log are read.
    """
    done = load_log(spark, location).select("load_id")
    base = _base_location(spark, location)
    tables = []
    for name in ["dim_customer", "dim_product", "dim_date", "fact_sales"]:
        schema = _schema_of(spark, name)
        path = f"{location}/{name}"
        if path_exists(spark, path):
            loads = spark.read.schema(schema).parquet(path).join(done, "load_id", "left_semi")
        else:
            loads = spark.createDataFrame([], schema)
        loads = loads.select(_TABLE_COLUMNS[name])
        if base is not None:
            stored = spark.read.parquet(f"{base}/{name}")
            if name == "fact_sales":
                stored = stored.withColumn("batch_no", F.lit(None).cast("int"))
            loads = stored.select(_TABLE_COLUMNS[name]).unionByName(loads)
        tables.append(loads)
    return Warehouse(*tables)


def is_appendable(spark: SparkSession, location: str) -> bool:
    """Whether an appendable warehouse was started at ``location``."""
    return path_exists(spark, f"{location}/{LOG}/_SUCCESS")


def start_appendable(spark: SparkSession, location: str, base: str | None) -> None:
    """Start an appendable warehouse at ``location`` on a stored base warehouse.

    The base (a folder written by ``store_warehouse``, or None for an empty
    start) is referenced, not copied, and must not change while loads are
    appended.  Its largest keys are read once and kept in the load log as
    load 0, so appends never rescan the base tables for them.
    """
    spark.createDataFrame([(base,)], "location string").write.mode("overwrite").parquet(f"{location}/{BASE}")
    maxima = [0, 0, 0, 0]
    if base is not None:
        tables = ["dim_customer", "dim_product", "dim_date", "fact_sales"]
        maxima = [
            spark.read.parquet(f"{base}/{t}").agg(F.coalesce(F.max(k), F.lit(0)).alias("m")).first().m
            for t, (_, k, _) in zip(tables, _MAXIMA)
        ]
    row = (None, None, None, None, None, None, *maxima, 0)
    _write_loads(spark.createDataFrame([row], LOG_SCHEMA), f"{location}/{LOG}")


def _current_maxima(spark: SparkSession, location: str) -> dict[str, int]:
    """The largest keys over all committed loads, whatever order they came in (zeros when none)."""
    top = load_log(spark, location).agg(*(F.coalesce(F.max(m), F.lit(0)).alias(m) for m, _, _ in _MAXIMA)).first()
    return {m: top[m] for m, _, _ in _MAXIMA}


def _new_members(pending: DataFrame, dim: DataFrame, attrs: list[str], key: str, start: int) -> DataFrame:
    firsts = pending.groupBy(*attrs).agg(F.min("load_id").alias("load_id"))
    known = dim.select(*attrs)
    same = reduce(lambda a, b: a & b, [firsts[c].eqNullSafe(known[c]) for c in attrs])
    unseen = firsts.join(known, same, "left_anti")
    return dense_keys(unseen, key, ["load_id"] + attrs, start=start)


def append_lines(lines: DataFrame, location: str) -> DataFrame:
    """Append pending loads of staged lines to an appendable warehouse.

    ``lines`` holds the nine staging columns, ``batch_no`` and ``load_id``.
    Load ids identify loads within one appendable warehouse, so one location
    is fed by one kind of loader (feed batches or one stream's micro-batches).
    Loads already in the log are skipped, and so are lines without a load id.  New members are keyed from each
    dimension's maximum plus one in (first load, natural key) order, NULLs
    first; loadable lines are numbered from the maximum ``sales_id`` plus one
    in (load, nine staging columns) order.  Returns the log rows of the loads
    this call applied.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    done = load_log(spark, location).select("load_id")
    pending = lines.where("load_id IS NOT NULL").join(done, "load_id", "left_anti")
    # Stored, because the log that tells which loads are pending is about to change.
    loads = pending.select("load_id").distinct().checkpoint()
    first, last = loads.agg(F.min("load_id"), F.max("load_id")).first()
    if first is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    wh = read_appendable(spark, location)
    top = _current_maxima(spark, location)

    days = pending.withColumn("full_date", sale_day("sale_date"))
    new_customers = _new_members(
        pending, wh.customers, CUSTOMER_ATTRIBUTES, "customer_key", top["max_customer_key"] + 1
    )
    new_products = _new_members(pending, wh.products, ["product_category"], "product_key", top["max_product_key"] + 1)
    new_days = _new_members(
        days, wh.dates.select("date_key", "full_date"), ["full_date"], "date_key", top["max_date_key"] + 1
    )
    new_dates = new_days.select("date_key", "full_date", *calendar_parts("full_date"), "load_id")

    loadable = pending.where(all_present())
    numbered = dense_keys(
        loadable, "sales_id", ["load_id"] + STAGING_COLUMNS, start=top["max_sales_id"] + 1, ties=True
    )
    customers = wh.customers.unionByName(new_customers.drop("load_id"))
    products = wh.products.unionByName(new_products.drop("load_id"))
    dates = wh.dates.select("date_key", "full_date").unionByName(new_dates.select("date_key", "full_date"))
    facts = split_join(numbered.withColumn("full_date", sale_day("sale_date")), customers, CUSTOMER_ATTRIBUTES)
    facts = split_join(facts, products, ["product_category"])
    facts = split_join(facts, dates, ["full_date"]).select(*FACT_COLUMNS, "batch_no", "load_id")

    _write_loads(new_customers.select(*DIM_CUSTOMER_COLUMNS, "load_id"), f"{location}/dim_customer")
    _write_loads(new_products.select(*DIM_PRODUCT_COLUMNS, "load_id"), f"{location}/dim_product")
    _write_loads(new_dates.select(*DIM_DATE_COLUMNS, "load_id"), f"{location}/dim_date")
    _write_loads(facts, f"{location}/fact_sales")

    stored = spark.read.schema(_schema_of(spark, "fact_sales")).parquet(f"{location}/fact_sales")
    # The bounds let Spark skip the folders of other loads; the join decides.
    applied = F.col("load_id").between(first, last)
    added = stored.where(applied).join(loads, "load_id", "left_semi").groupBy("load_id").agg(
        F.count(F.lit(1)).alias("fact_rows_added"),
        F.min("sales_id").alias("first_sales_id"),
        F.max("sales_id").alias("last_sales_id"),
    )

    def members(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("load_id").agg(F.count(F.lit(1)).alias(name))

    counted = (
        loads.join(added, "load_id", "left")
        .join(members(new_customers, "new_customers"), "load_id", "left")
        .join(members(new_products, "new_products"), "load_id", "left")
        .join(members(new_dates, "new_dates"), "load_id", "left")
        .select(
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ["fact_rows_added", "new_customers", "new_products", "new_dates"]
            ],
            "first_sales_id",
            "last_sales_id",
            "load_id",
        )
    )
    # Running maxima over the loads of this call: one row per load, so the
    # window is bounded by the number of loads.
    upto = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    summary = counted.select(
        *[c for c in counted.columns if c != "load_id"],
        *[(F.lit(top[m]) + F.sum(n).over(upto)).cast("bigint").alias(m) for m, _, n in _MAXIMA],
        "load_id",
    )
    _write_loads(summary, f"{location}/{LOG}")
    log = load_log(spark, location)
    return log.where(applied).join(loads, "load_id", "left_semi").select(*log.columns)


def append_sales_batches(feed: DataFrame, location: str) -> DataFrame:
    """Apply every unapplied feed batch in batch order; return each batch's log row.

    A batch's ``batch_no`` is its load id.  Returns one row per applied batch,
    whether applied now or by an earlier run.
    """
    lines = feed.select(*STAGING_COLUMNS, "batch_no", F.col("batch_no").cast("bigint").alias("load_id"))
    append_lines(lines, location)
    log = load_log(feed.sparkSession, location).where(F.col("load_id") > 0)
    return log.select(
        F.col("load_id").cast("int").alias("batch_no"),
        "fact_rows_added",
        "new_customers",
        "new_products",
        "new_dates",
        "first_sales_id",
        "last_sales_id",
    ).orderBy("batch_no")


# DuckDB statements of the feed jobs.
FEED_QUARANTINE_SQL = """
SELECT *, concat_ws(',', CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN gender IS NULL THEN 'gender' END,
  CASE WHEN age IS NULL THEN 'age' END, CASE WHEN product_category IS NULL THEN 'product_category' END,
  CASE WHEN sale_date IS NULL THEN 'sale_date' END) AS reason
FROM sales_feed WHERE reason <> ''
"""

_PRESENT = (
    "customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL "
    "AND product_category IS NOT NULL AND sale_date IS NOT NULL"
)
_NINE = (
    "transaction_id, sale_date, customer_id, gender, age, product_category, "
    "quantity, price_per_unit, total_amount"
)

FEED_LATE_ROWS_SQL = """
SELECT batch_no, file_name, transaction_id, sale_date, received_at,
       CAST(CAST(received_at AS DATE) - CAST(sale_date AS DATE) AS INT) AS days_late,
       COALESCE(CAST(sale_date AS DATE) <= (SELECT MAX(CAST(sale_date AS DATE)) FROM stg_sales), FALSE)
         AS in_loaded_period
FROM sales_feed
WHERE sale_date IS NOT NULL AND CAST(received_at AS DATE) - CAST(sale_date AS DATE) > 1
"""

FEED_RESENT_ROWS_SQL = f"""
WITH t AS (
  SELECT {_NINE}, NULL::INT AS batch_no FROM stg_sales
  UNION ALL SELECT {_NINE}, batch_no FROM sales_feed
)
SELECT {_NINE}, CAST(COUNT(*) FILTER (WHERE batch_no IS NULL) AS BIGINT) AS staging_copies,
       CAST(COUNT(batch_no) AS BIGINT) AS feed_copies, MIN(batch_no) AS first_batch, MAX(batch_no) AS last_batch
FROM t GROUP BY ALL
HAVING COUNT(batch_no) >= 1 AND COUNT(*) >= 2
"""

FEED_BATCH_SUMMARY_SQL = f"""
SELECT batch_no, CAST(COUNT(*) AS BIGINT) AS rows_received,
       CAST(COUNT(DISTINCT file_name) AS BIGINT) AS files,
       CAST(COUNT(*) FILTER (WHERE {_PRESENT}) AS BIGINT) AS loadable_rows,
       CAST(COUNT(*) FILTER (WHERE sale_date IS NOT NULL
            AND CAST(received_at AS DATE) - CAST(sale_date AS DATE) > 1) AS BIGINT) AS late_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_feed g WHERE g.batch_no = f.batch_no))
            AS BIGINT) AS repeated_rows
FROM sales_feed f GROUP BY batch_no ORDER BY batch_no
"""

MONTHLY_SALES_WITH_FEED_SQL = f"""
WITH r AS (
  SELECT sale_date, total_amount, TRUE AS staged FROM stg_sales WHERE {_PRESENT}
  UNION ALL SELECT sale_date, total_amount, FALSE FROM sales_feed WHERE {_PRESENT}
), m AS (
  SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
         SUM(total_amount) FILTER (WHERE staged) AS s, SUM(total_amount) FILTER (WHERE NOT staged) AS f
  FROM r GROUP BY 1, 2
)
SELECT year, month, CAST(s AS DECIMAL(38,2)) AS staging_sales, CAST(f AS DECIMAL(38,2)) AS feed_sales,
       CAST(CASE WHEN s IS NULL AND f IS NULL THEN NULL ELSE COALESCE(s, 0) + COALESCE(f, 0) END
            AS DECIMAL(38,2)) AS total_sales
FROM m ORDER BY year, month
"""

APPEND_SALES_BATCH_SQL = f"""
WITH batches AS (SELECT DISTINCT batch_no FROM sales_feed),
fc AS (SELECT customer_id, gender, age, MIN(batch_no) AS b FROM sales_feed GROUP BY ALL),
nc AS (
  SELECT b, COUNT(*) AS n FROM fc WHERE NOT EXISTS (
    SELECT 1 FROM stg_sales s WHERE s.customer_id IS NOT DISTINCT FROM fc.customer_id
      AND s.gender IS NOT DISTINCT FROM fc.gender AND s.age IS NOT DISTINCT FROM fc.age)
  GROUP BY b
),
fp AS (SELECT product_category, MIN(batch_no) AS b FROM sales_feed GROUP BY ALL),
np AS (
  SELECT b, COUNT(*) AS n FROM fp WHERE NOT EXISTS (
    SELECT 1 FROM stg_sales s WHERE s.product_category IS NOT DISTINCT FROM fp.product_category)
  GROUP BY b
),
fd AS (SELECT CAST(sale_date AS DATE) AS d, MIN(batch_no) AS b FROM sales_feed GROUP BY 1),
nd AS (
  SELECT b, COUNT(*) AS n FROM fd WHERE NOT EXISTS (
    SELECT 1 FROM stg_sales s WHERE CAST(s.sale_date AS DATE) IS NOT DISTINCT FROM fd.d)
  GROUP BY b
),
base AS (SELECT COUNT(*) AS n FROM stg_sales WHERE {_PRESENT}),
facts AS (SELECT batch_no, COUNT(*) AS n FROM sales_feed WHERE {_PRESENT} GROUP BY batch_no),
cum AS (
  SELECT batch_no, COALESCE(n, 0) AS n,
         SUM(COALESCE(n, 0)) OVER (ORDER BY batch_no) - COALESCE(n, 0) AS before
  FROM batches LEFT JOIN facts USING (batch_no)
)
SELECT cum.batch_no, CAST(cum.n AS BIGINT) AS fact_rows_added,
       CAST(COALESCE(nc.n, 0) AS BIGINT) AS new_customers, CAST(COALESCE(np.n, 0) AS BIGINT) AS new_products,
       CAST(COALESCE(nd.n, 0) AS BIGINT) AS new_dates,
       CAST(CASE WHEN cum.n > 0 THEN base.n + cum.before + 1 END AS BIGINT) AS first_sales_id,
       CAST(CASE WHEN cum.n > 0 THEN base.n + cum.before + cum.n END AS BIGINT) AS last_sales_id
FROM cum CROSS JOIN base
LEFT JOIN nc ON nc.b = cum.batch_no LEFT JOIN np ON np.b = cum.batch_no LEFT JOIN nd ON nd.b = cum.batch_no
ORDER BY cum.batch_no
"""
