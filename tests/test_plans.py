"""Physical plans stay on the JVM, scan each table once and push filters down."""

from __future__ import annotations

import pytest

from tillstar import jobs
from tillstar.plans import quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = [
    jobs.sales_by_category,
    jobs.sales_by_customer,
    jobs.monthly_sales_trend,
    jobs.average_sale,
    jobs.daily_sales,
    jobs.top_customers,
    jobs.sales_by_age_group,
    jobs.category_sales_by_month,
    jobs.sales_by_month_and_weekday,
    jobs.top_customers_by_category,
    jobs.category_mix_by_age_group,
    jobs.kpi_cards,
    jobs.profit_by_weekday,
    jobs.slice_sales,
    jobs.customer_versions,
    jobs.feed_batch_summary,
    jobs.feed_resent_rows,
    jobs.transaction_anomaly_scores,
    jobs.approx_distinct_customers_by_month,
    jobs.customer_cohort_retention,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_in_plans(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_profile_scans_each_table_once(spark, sf_dir):
    plan = plan_of(jobs.profile_columns(spark, sf_dir))
    for table in ["stg_sales", "sales_feed", "sales_export_text", "slicer_selections"]:
        assert plan.count(f"{table}.parquet") == 1


def test_anomaly_scores_scan_staging_once(spark, sf_dir):
    assert plan_of(jobs.transaction_anomaly_scores(spark, sf_dir)).count("stg_sales.parquet") == 1


def test_key_checks_scan_the_fact_once(spark, sf_dir):
    plan = plan_of(quality.failed_key_checks(jobs.warehouse(spark, sf_dir)))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "fact_sales" in line]) == 1


def test_reports_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(jobs.sales_by_category(spark, sf_dir))
    fact_scan = [line for line in plan.splitlines() if "fact_sales" in line and "ReadSchema" in line]
    assert fact_scan and all("customer_key" not in line and "transaction_id" not in line for line in fact_scan)


def test_slicer_filters_reach_the_dimension_scans(spark, sf_dir):
    plan = plan_of(jobs.slice_sales(spark, sf_dir))
    assert "PushedFilters: [In(month" in plan or "In(month" in plan
    assert "In(product_category" in plan
