"""One sales history out of all deliveries, each line once.

The legacy export, the initial import and the feed overlap: lines with equal values are
one sale there.  The registers number their lines, so each of those is a sale of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizing import grouped_by_task
from tillstar.plans.star import Warehouse, build_warehouse
from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.legacy_import import STAGE_SALES_IMPORT_SQL, parse_export, rejected_records, valid_records
from tillstar.sources.tables import write_table

# Where a line can come from; of several, the first counts.
SOURCES = ["legacy", "import", "feed", "register"]


def sales_history(legacy: DataFrame, staged: DataFrame, feed: DataFrame, register_lines: DataFrame) -> DataFrame:
    """All sale lines with the first ``source`` that holds each and the ``line_id`` of register lines.

    Copies meet in one grouping.  NULL equals NULL.
    """
    given = [df.select(*STAGING_COLUMNS, F.lit(i).alias("place")) for i, df in enumerate((legacy, staged, feed))]
    lines = grouped_by_task(given[0].unionByName(given[1]).unionByName(given[2]), STAGING_COLUMNS)
    once = lines.groupBy(*STAGING_COLUMNS).agg(F.min("place").alias("place"))
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("place") + 1)
    unnumbered = once.select(source.alias("source"), F.lit(None).cast("bigint").alias("line_id"), *STAGING_COLUMNS)
    return unnumbered.unionByName(register_lines.select(F.lit(SOURCES[3]).alias("source"), "line_id", *STAGING_COLUMNS))


def consolidate_sales_history(
    export: DataFrame, staged: DataFrame, feed: DataFrame, register_lines: DataFrame, location: str
) -> tuple[DataFrame, Warehouse]:
    """Store the history, its warehouse and the quarantined export records under ``location``.

    Returns the stored history and warehouse.  A rerun replaces all of them with the same.
    """
    parsed = parse_export(export)
    write_table(rejected_records(parsed), f"{location}/quarantine")
    write_table(sales_history(valid_records(parsed), staged, feed, register_lines), f"{location}/stg_sales")
    stored = export.sparkSession.read.parquet(f"{location}/stg_sales")
    wh, _ = build_warehouse(stored.select(*STAGING_COLUMNS), f"{location}/warehouse")
    return stored, wh


def consolidate_sales_history_sql(current_lines: str) -> str:
    """DuckDB statement of the history, given the one of the registers' current lines."""
    nine = ", ".join(STAGING_COLUMNS)
    return f"""
WITH legacy_records AS ({STAGE_SALES_IMPORT_SQL}), register_current AS ({current_lines}), rows AS (
  SELECT 0 AS place, {nine} FROM legacy_records
  UNION ALL SELECT 1, {nine} FROM stg_sales
  UNION ALL SELECT 2, {nine} FROM sales_feed
)
SELECT ['legacy', 'import', 'feed'][MIN(place) + 1] AS source, NULL::BIGINT AS line_id, {nine} FROM rows GROUP BY {nine}
UNION ALL SELECT 'register', line_id, {nine} FROM register_current
"""
