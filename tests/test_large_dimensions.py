"""With no dimension small enough to broadcast, jobs take shuffle joins and agree."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches
from tillstar.plans import dashboard, reports, star
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_staging


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_build_and_reports_without_broadcasts(spark, sf_dir, duck, no_broadcast):
    stg = read_staging(spark, sf_dir)
    wh = star.store_warehouse(star.build_star(stg), new_folder(spark, "no_broadcast"))
    assert_matches(wh.fact, duck, star.FACT_SALES_SQL)
    plan = reports.sales_by_customer(wh)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert_matches(reports.sales_by_customer(wh), duck, reports.SALES_BY_CUSTOMER_SQL, ordered=True)
    assert_matches(reports.category_mix_by_age_group(wh), duck, reports.CATEGORY_MIX_BY_AGE_GROUP_SQL, ordered=True)
    assert_matches(dashboard.kpi_cards(wh), duck, dashboard.KPI_CARDS_SQL)


def test_resent_lines_without_broadcasts(spark, sf_dir, duck, no_broadcast):
    from tillstar import jobs
    from tillstar.plans import feed

    assert_matches(jobs.feed_resent_rows(spark, sf_dir), duck, feed.FEED_RESENT_ROWS_SQL)
