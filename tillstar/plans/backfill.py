"""Load the legacy export into a stored warehouse, each sale line once.

The export repeats records under new numbers, within a file and across files.  Of
records with equal values the lowest number is loaded; the others are counted, as are
invalid ones, which go to quarantine, and ones that miss a joining attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import money_total
from tillstar.functions.rows import all_present
from tillstar.plans import feed
from tillstar.schemas import CUSTOMER_ATTRIBUTES, STAGING_COLUMNS
from tillstar.sources.legacy_import import STAGE_SALES_IMPORT_SQL, parse_export, rejected_records, valid_records
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import write_table

# The export is one load of the appendable warehouse; load 0 is its base.
LOAD_ID = 1


def first_records(valid: DataFrame) -> DataFrame:
    """Each distinct line once, under the lowest ``record_no`` that holds it and that record's file."""
    first = valid.groupBy(*STAGING_COLUMNS).agg(F.min(F.struct("record_no", "file_name")).alias("first"))
    return first.select("first.*", *STAGING_COLUMNS)


def account_for_records(parsed: DataFrame, firsts: DataFrame, known_customers: DataFrame) -> DataFrame:
    """What became of every record, per file.

    ``records`` is the sum of the four counts after it.  ``new_customers`` counts the
    loaded customer members of a file that ``known_customers`` lacks.
    """
    files = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("first_failure").alias("invalid_records")
    )
    loaded = F.when(all_present(), F.lit(1))
    chosen = firsts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("chosen"),
        F.count(loaded).alias("loaded"),
        F.sum(F.when(all_present(), F.col("total_amount"))).alias("sales"),
    )
    members = firsts.where(all_present()).select("file_name", *CUSTOMER_ATTRIBUTES).distinct()
    unseen = members.join(known_customers, CUSTOMER_ATTRIBUTES, "left_anti")
    unseen = unseen.groupBy("file_name").agg(F.count(F.lit(1)).alias("unseen"))
    told = files.join(chosen, "file_name", "left").join(unseen, "file_name", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return told.select(
        "file_name",
        "records",
        "invalid_records",
        (F.col("records") - F.col("invalid_records") - count("chosen")).alias("repeated_records"),
        (count("chosen") - count("loaded")).alias("unmatched_records"),
        count("loaded").alias("loaded_records"),
        count("unseen").alias("new_customers"),
        money_total("sales").alias("loaded_sales"),
    )


def backfill_legacy_sales(raw: DataFrame, known_customers: DataFrame, location: str, quarantine_path: str) -> DataFrame:
    """Append the export's lines to the appendable warehouse at ``location`` and account for its records.

    ``known_customers`` holds the customer members from before.  Members that the
    warehouse lacks get keys after its largest; keys that exist stay.  A rerun adds
    nothing and gives the same account.  Invalid records replace the quarantine.
    """
    parsed = parse_export(raw)
    write_table(rejected_records(parsed), quarantine_path)
    # Stored, because the load and the account read the chosen records many times.
    chosen = new_folder(raw.sparkSession, "first_records")
    write_table(first_records(valid_records(parsed)), chosen)
    firsts = raw.sparkSession.read.parquet(chosen)
    lines = firsts.select(*STAGING_COLUMNS, F.lit(None).cast("int").alias("batch_no"), F.lit(LOAD_ID).cast("bigint").alias("load_id"))
    feed.append_lines(lines, location)
    return account_for_records(parsed, firsts, known_customers.select(*CUSTOMER_ATTRIBUTES))


# DuckDB statement of the account.
BACKFILL_LEGACY_SALES_SQL = f"""
WITH legacy_records AS ({STAGE_SALES_IMPORT_SQL}), ranked AS (
  SELECT l.*, e.file_name, ROW_NUMBER() OVER (PARTITION BY l.transaction_id, l.sale_date, l.customer_id, l.gender,
    l.age, l.product_category, l.quantity, l.price_per_unit, l.total_amount ORDER BY l.record_no) AS occurrence
  FROM legacy_records l JOIN sales_export_text e USING (record_no)
), judged AS (
  SELECT *, occurrence = 1 AND (customer_id IS NULL OR gender IS NULL OR age IS NULL OR product_category IS NULL
    OR sale_date IS NULL) AS unmatched,
    occurrence = 1 AND customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
      AND product_category IS NOT NULL AND sale_date IS NOT NULL AS loaded
  FROM ranked
), members AS (
  SELECT file_name, COUNT(*) AS n FROM (
    SELECT DISTINCT file_name, customer_id, gender, age FROM judged WHERE loaded) m
  WHERE NOT EXISTS (SELECT 1 FROM stg_sales s
    WHERE s.customer_id = m.customer_id AND s.gender = m.gender AND s.age = m.age)
  GROUP BY file_name
)
SELECT e.file_name, COUNT(*) AS records, COUNT(*) - COUNT(j.record_no) AS invalid_records,
  COUNT(*) FILTER (WHERE j.occurrence > 1) AS repeated_records, COUNT(*) FILTER (WHERE j.unmatched) AS unmatched_records,
  COUNT(*) FILTER (WHERE j.loaded) AS loaded_records, COALESCE(ANY_VALUE(m.n), 0) AS new_customers,
  CAST(SUM(j.total_amount) FILTER (WHERE j.loaded) AS DECIMAL(38,2)) AS loaded_sales
FROM sales_export_text e LEFT JOIN judged j USING (record_no) LEFT JOIN members m ON m.file_name = e.file_name
GROUP BY e.file_name
"""
