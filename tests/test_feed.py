"""Feed checks and appends agree with DuckDB; appends are idempotent."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.plans import feed
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_feed

CASES = [
    (jobs.feed_late_rows, feed.FEED_LATE_ROWS_SQL, False),
    (jobs.feed_resent_rows, feed.FEED_RESENT_ROWS_SQL, False),
    (jobs.feed_batch_summary, feed.FEED_BATCH_SUMMARY_SQL, True),
    (jobs.monthly_sales_with_feed, feed.MONTHLY_SALES_WITH_FEED_SQL, True),
    (jobs.append_sales_batch, feed.APPEND_SALES_BATCH_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql, ordered):
    assert_matches(job(spark, sf_dir), duck, sql, ordered=ordered)


def test_rerun_and_resume_add_nothing_twice(spark, small_dir):
    lines = read_feed(spark, small_dir)
    location = new_folder(spark, "append_test")
    feed.start_appendable(spark, location, jobs.shared_location(spark, small_dir))
    first = feed.append_sales_batches(lines.where("batch_no <= 30"), location)
    assert [r.batch_no for r in first.collect()] == list(range(1, 31))
    resumed = feed.append_sales_batches(lines, location).collect()
    again = feed.append_sales_batches(lines, location).collect()
    assert resumed == again and len(again) == 90
    wh = feed.read_appendable(spark, location)
    base = jobs.warehouse(spark, small_dir)
    loadable = lines.where(
        "customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL "
        "AND product_category IS NOT NULL AND sale_date IS NOT NULL"
    ).count()
    assert wh.fact.count() == base.fact.count() + loadable
    assert wh.fact.select("sales_id").distinct().count() == wh.fact.count()
    assert wh.customers.select("customer_key").distinct().count() == wh.customers.count()
    assert wh.customers.count() == wh.customers.select("customer_id", "gender", "age").distinct().count()
