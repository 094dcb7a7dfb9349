"""Runnable jobs: each takes a session and an input folder and returns a DataFrame.

The input folder holds the raw tables as Parquet (``stg_sales``,
``sales_feed``, ``sales_export_text``, ``slicer_selections``).  Jobs that
report on the star schema share one stored warehouse per session and input
folder, built on first use under the session's shared folder and again when the
input's files change.  Jobs that keep something between runs (appends, streams,
metadata, layouts, refreshed cards) keep it in one place for each state of the
input folder, so that a second run goes on where the first ended.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import profile
from tillstar.plans import (
    anomalies,
    backfill,
    baskets,
    cleaning,
    dashboard,
    drift,
    estimates,
    feed,
    forecast,
    history,
    layout,
    profiling,
    quality,
    register,
    report_totals,
    reports,
    repurchase,
    segments,
    spellings,
    star,
)
from tillstar.sources import legacy_import
from tillstar.streaming import feed_stream
from tillstar.sources.storage import files_version, is_folder, new_folder, path_exists, steady_folder
from tillstar.sources.tables import conform, preview_table, read_feed, read_register, read_staging, read_table, retype_column, write_table

_WAREHOUSES: dict[tuple[str, str], tuple[str, star.Warehouse]] = {}
_LOCK = threading.Lock()


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, files_version(spark, folder)


def _shared(spark: SparkSession, folder: str) -> tuple[str, star.Warehouse]:
    key = _key(spark, folder)
    with _LOCK:
        if key not in _WAREHOUSES:
            location = new_folder(spark, "warehouse")
            built = star.store_warehouse(star.build_star(read_staging(spark, folder)), location)
            _WAREHOUSES[key] = (location, built)
        return _WAREHOUSES[key]


def warehouse(spark: SparkSession, folder: str) -> star.Warehouse:
    """The stored warehouse built from ``folder``'s staging table, built once per session."""
    return _shared(spark, folder)[1]


def shared_location(spark: SparkSession, folder: str) -> str:
    """Where the shared warehouse of ``folder`` is stored."""
    return _shared(spark, folder)[0]


# ---------------------------------------------------------------- star build


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).customers


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).products


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dates


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact


def dim_product_loose_collation(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product_loose_collation(read_staging(spark, folder))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = star.build_warehouse(
        read_staging(spark, folder), new_folder(spark, "warehouse"), namespace="tillstar_warehouse"
    )
    return counts


# ---------------------------------------------------------------- reports


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(warehouse(spark, folder))


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_customer(warehouse(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_trend(warehouse(spark, folder))


def average_sale(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_sale(warehouse(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales(warehouse(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(warehouse(spark, folder))


def sales_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_gender(warehouse(spark, folder))


def sales_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_age_group(warehouse(spark, folder))


def category_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales_by_month(warehouse(spark, folder))


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_weekday(warehouse(spark, folder))


def sales_by_month_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month_and_weekday(warehouse(spark, folder))


def sales_by_category_loose_collation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category_loose_collation(warehouse(spark, folder))


def year_over_year_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_over_year_monthly_sales(warehouse(spark, folder))


def running_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_monthly_sales(warehouse(spark, folder))


def top_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_category(warehouse(spark, folder))


def category_mix_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_mix_by_age_group(warehouse(spark, folder))


# ---------------------------------------------------------------- dashboard

# The slice a promotions review looks at: the first ten days of November and
# December, for two gift categories.
REVIEW_MONTHS = [11, 12]
REVIEW_CATEGORIES = ["Electronics", "Toys & Games"]
REVIEW_DAYS = list(range(1, 11))


def slice_sales(spark: SparkSession, folder: str) -> DataFrame:
    sliced = dashboard.slice_sales(warehouse(spark, folder), REVIEW_MONTHS, REVIEW_CATEGORIES, REVIEW_DAYS)
    return sliced.fact


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_cards(warehouse(spark, folder))


def profit_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.profit_by_weekday(warehouse(spark, folder))


def transactions_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.transactions_by_weekday(warehouse(spark, folder))


def sales_by_month_name(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.sales_by_month_name(warehouse(spark, folder))


def gender_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.gender_sales_share(warehouse(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.category_performance(warehouse(spark, folder))


def sales_vs_profit(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.sales_vs_profit(warehouse(spark, folder))


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    selections = spark.read.parquet(f"{folder}/slicer_selections.parquet")
    return dashboard.refresh_dashboard(warehouse(spark, folder), selections, steady_folder(spark, "dashboard_cards", folder))


# ---------------------------------------------------------------- quality


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_customers(warehouse(spark, folder).customers)


def duplicate_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_date_keys(warehouse(spark, folder).dates)


def unmatched_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_staging_rows(read_staging(spark, folder))


def staging_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.staging_exact_duplicates(read_staging(spark, folder))


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_versions(read_staging(spark, folder))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    merged = quality.merge_duplicate_customers(warehouse(spark, folder))
    stored = star.store_warehouse(merged, new_folder(spark, "merged_warehouse"))
    return stored.fact.select("sales_id", "customer_key", "total_amount")


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_quality_checks(
        warehouse(spark, folder), read_staging(spark, folder), new_folder(spark, "quality_checks")
    )


# ---------------------------------------------------------------- layout and staging

# The window a year-end review reads from the date-partitioned fact.
WINDOW_START = dt.date(2022, 12, 25)
WINDOW_END = dt.date(2023, 1, 7)

# Ids a support desk looks up, exact text: the guest id, one loyalty id in
# three spellings, and an id with no member.
LOOKUP_IDS = ["GUEST", "L0000000017", "l0000000017", "L0000000017 ", "L9999999999"]

# The moment the metadata job stamps on its snapshot.
METADATA_AS_OF = dt.datetime(2027, 1, 1)


def date_range_partition(spark: SparkSession, folder: str) -> DataFrame:
    return layout.date_range_partition(read_staging(spark, folder))


def load_partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    rows = layout.partitioned_fact(warehouse(spark, folder))
    return layout.store_partitioned_fact(rows, new_folder(spark, "fact_sales_partitioned"))


def partitioned_fact_window(spark: SparkSession, folder: str) -> DataFrame:
    path = steady_folder(spark, "fact_sales_by_date", folder)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        layout.store_partitioned_fact(layout.partitioned_fact(warehouse(spark, folder)), path)
    return layout.read_date_window(spark, path, WINDOW_START, WINDOW_END)


def cluster_fact(spark: SparkSession, folder: str) -> DataFrame:
    return layout.cluster_fact(warehouse(spark, folder).fact, new_folder(spark, "fact_sales_clustered"))


def cluster_fact_all_keys(spark: SparkSession, folder: str) -> DataFrame:
    stored = layout.cluster_fact_all_keys(warehouse(spark, folder).fact, new_folder(spark, "fact_sales_all_keys"))
    return layout.files_per_filter(stored)


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    path = steady_folder(spark, "customer_lookup", folder)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        layout.store_customer_lookup(warehouse(spark, folder).customers, path)
    return layout.lookup_customers(spark, path, LOOKUP_IDS)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in profiling.INPUT_TABLE_TYPES}
    return profile.profile_columns(spark, tables)


def refresh_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.refresh_metadata(
        spark, warehouse(spark, folder).tables(), steady_folder(spark, "dw_metadata", folder), METADATA_AS_OF
    )


def stage_sales_import(spark: SparkSession, folder: str) -> DataFrame:
    raw = conform(spark.read.parquet(f"{folder}/sales_export_text.parquet"), legacy_import.EXPORT_SCHEMA)
    run = steady_folder(spark, "legacy_import", folder)
    return legacy_import.stage_export(raw, f"{run}/stg_sales", f"{run}/stg_sales_quarantine")


def clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_staging(read_staging(spark, folder), new_folder(spark, "stg_sales_clean"))


def merge_register_revisions(spark: SparkSession, folder: str) -> DataFrame:
    location = steady_folder(spark, "register_lines", folder)
    register.merge_deliveries(read_register(spark, folder), location)
    return register.current_lines(spark, location)


def backfill_legacy_sales(spark: SparkSession, folder: str) -> DataFrame:
    run = steady_folder(spark, "legacy_backfill", folder)
    if not feed.is_appendable(spark, f"{run}/warehouse"):
        feed.start_appendable(spark, f"{run}/warehouse", shared_location(spark, folder))
    return backfill.backfill_legacy_sales(_export(spark, folder), warehouse(spark, folder).customers, f"{run}/warehouse", f"{run}/quarantine")


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "sales_export_text"), legacy_import.EXPORT_SCHEMA)


def consolidate_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    lines = merge_register_revisions(spark, folder)
    location = steady_folder(spark, "sales_history", folder)
    return history.consolidate_sales_history(
        _export(spark, folder), read_staging(spark, folder), read_feed(spark, folder), lines, location
    )[0]


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    names = ["stg_sales", "sales_feed", "sales_export_text", "register_lines"]
    return quality.candidate_keys({name: read_table(spark, folder, name) for name in names})


def link_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    links = spellings.link_customer_ids(read_staging(spark, folder)).checkpoint()
    star.store_warehouse(spellings.with_main_ids(warehouse(spark, folder), links), new_folder(spark, "linked_customers"))
    return links


def retype_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    path = new_folder(spark, "stg_sales_retyped")
    write_table(retype_column(read_staging(spark, folder), "transaction_id", "string"), path)
    return spark.read.parquet(path)


def preview_staging(spark: SparkSession, folder: str) -> DataFrame:
    return preview_table(read_staging(spark, folder), 100)


# ---------------------------------------------------------------- feed


def feed_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_late_rows(read_feed(spark, folder), read_staging(spark, folder))


def feed_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_resent_rows(read_feed(spark, folder), read_staging(spark, folder))


def feed_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_batch_summary(read_feed(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_quarantine(read_feed(spark, folder), steady_folder(spark, "feed_quarantine", folder))


def profile_feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    location = steady_folder(spark, "delivery_profiles", folder)
    return drift.profile_feed_changes(read_staging(spark, folder), read_feed(spark, folder), location)


def refresh_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    location = steady_folder(spark, "report_totals", folder)
    return report_totals.refresh_sales_reports(read_staging(spark, folder), read_feed(spark, folder), location)


def monthly_sales_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.monthly_sales_with_feed(read_staging(spark, folder), read_feed(spark, folder))


def append_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    location = steady_folder(spark, "appendable_warehouse", folder)
    if not feed.is_appendable(spark, location):
        feed.start_appendable(spark, location, shared_location(spark, folder))
    return feed.append_sales_batches(read_feed(spark, folder), location)


# ---------------------------------------------------------------- streaming


def _feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed table, which is one file or, as Spark writes it, a folder of files."""
    table = "sales_feed.parquet"
    if is_folder(spark, f"{folder}/{table}"):
        return feed_stream.feed_stream(spark, f"{folder}/{table}")
    return feed_stream.feed_stream(spark, folder, file_glob=table)


def stream_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    run = steady_folder(spark, "stream_feed_load", folder)
    feed_stream.load_feed(_feed_lines(spark, folder), f"{run}/warehouse", f"{run}/checkpoint")
    return feed_stream.loaded_lines(spark, f"{run}/warehouse")


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    run = steady_folder(spark, "stream_daily_sales", folder)
    return feed_stream.stream_daily_sales(_feed_lines(spark, folder), f"{run}/daily_sales", f"{run}/checkpoint")


def stream_kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    run = steady_folder(spark, "stream_kpi_totals", folder)
    return feed_stream.stream_kpi_totals(_feed_lines(spark, folder), f"{run}/kpi_totals", f"{run}/checkpoint")


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    run = steady_folder(spark, "stream_outlier_alerts", folder)
    fact = warehouse(spark, folder).fact
    return feed_stream.stream_outlier_alerts(_feed_lines(spark, folder), fact, f"{run}/alerts", f"{run}/checkpoint")


# ---------------------------------------------------------------- anomalies and estimates


def sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.sales_outliers(warehouse(spark, folder))


def outliers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.outliers_by_category(warehouse(spark, folder))


def iterative_outlier_trimming(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.iterative_outlier_trimming(warehouse(spark, folder))


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.transaction_anomaly_scores(read_staging(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(warehouse(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_amount_quantiles(warehouse(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_customers(warehouse(spark, folder))


def sampled_kpi_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sampled_kpi_estimate(warehouse(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_segments(warehouse(spark, folder), new_folder(spark, "customer_segments"))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.monthly_sales_forecast(warehouse(spark, folder))


def amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.amount_mismatches(read_staging(spark, folder))


def transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transaction_totals(read_staging(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(warehouse(spark, folder))


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_by_category(warehouse(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_size_distribution(read_staging(spark, folder))


def category_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.category_basket_rules(read_staging(spark, folder))


# The quarter whose buyers are predicted.
NEXT_QUARTER = dt.date(2024, 10, 1), dt.date(2025, 1, 1)


def repurchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.repurchase_prediction(read_staging(spark, folder), *NEXT_QUARTER)
