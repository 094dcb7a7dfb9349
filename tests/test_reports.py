"""Reports and dashboard datasets agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.plans import dashboard, reports

ORDERED = [
    (jobs.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    (jobs.sales_by_customer, reports.SALES_BY_CUSTOMER_SQL),
    (jobs.monthly_sales_trend, reports.MONTHLY_SALES_TREND_SQL),
    (jobs.average_sale, reports.AVERAGE_SALE_SQL),
    (jobs.daily_sales, reports.DAILY_SALES_SQL),
    (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    (jobs.sales_by_gender, reports.SALES_BY_GENDER_SQL),
    (jobs.sales_by_age_group, reports.SALES_BY_AGE_GROUP_SQL),
    (jobs.category_sales_by_month, reports.CATEGORY_SALES_BY_MONTH_SQL),
    (jobs.sales_by_weekday, reports.SALES_BY_WEEKDAY_SQL),
    (jobs.sales_by_month_and_weekday, reports.SALES_BY_MONTH_AND_WEEKDAY_SQL),
    (jobs.sales_by_category_loose_collation, reports.SALES_BY_CATEGORY_LOOSE_COLLATION_SQL),
    (jobs.year_over_year_monthly_sales, reports.YEAR_OVER_YEAR_MONTHLY_SALES_SQL),
    (jobs.running_monthly_sales, reports.RUNNING_MONTHLY_SALES_SQL),
    (jobs.top_customers_by_category, reports.TOP_CUSTOMERS_BY_CATEGORY_SQL),
    (jobs.category_mix_by_age_group, reports.CATEGORY_MIX_BY_AGE_GROUP_SQL),
    (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.returns_by_category, reports.RETURNS_BY_CATEGORY_SQL),
    (jobs.basket_size_distribution, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    (jobs.kpi_cards, dashboard.KPI_CARDS_SQL),
    (jobs.profit_by_weekday, dashboard.PROFIT_BY_WEEKDAY_SQL),
    (jobs.transactions_by_weekday, dashboard.TRANSACTIONS_BY_WEEKDAY_SQL),
    (jobs.sales_by_month_name, dashboard.SALES_BY_MONTH_NAME_SQL),
    (jobs.gender_sales_share, dashboard.GENDER_SALES_SHARE_SQL),
    (jobs.category_performance, dashboard.CATEGORY_PERFORMANCE_SQL),
    (jobs.sales_vs_profit, dashboard.SALES_VS_PROFIT_SQL),
    (jobs.refresh_dashboard, dashboard.REFRESH_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_report_matches_oracle(spark, sf_dir, duck, job, sql):
    assert_matches(job(spark, sf_dir), duck, sql, ordered=True)


def test_slice_matches_oracle(spark, sf_dir, duck):
    sql = dashboard.slice_sales_sql(jobs.REVIEW_MONTHS, jobs.REVIEW_CATEGORIES, jobs.REVIEW_DAYS)
    assert_matches(jobs.slice_sales(spark, sf_dir), duck, sql)
