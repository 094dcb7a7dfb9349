"""Streams reach the batch result, and restarts neither lose nor repeat lines."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_feed
from tillstar.streaming import feed_stream

CASES = [
    (jobs.stream_feed_load, feed_stream.STREAM_FEED_LOAD_SQL, False),
    (jobs.stream_daily_sales, feed_stream.STREAM_DAILY_SALES_SQL, True),
    (jobs.stream_kpi_totals, feed_stream.STREAM_KPI_TOTALS_SQL, True),
    (jobs.stream_outlier_alerts, feed_stream.STREAM_OUTLIER_ALERTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql, ordered):
    assert_matches(job(spark, sf_dir), duck, sql, ordered=ordered, rel=1e-9)


def _land(spark, lines, landing, low, high):
    part = lines.where(f"batch_no BETWEEN {low} AND {high}")
    part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/batches_{low:03d}_{high:03d}")


@pytest.fixture(scope="module")
def split_feed(spark, small_dir):
    """The small feed delivered in three drops, as files arriving over time."""
    lines = read_feed(spark, small_dir)
    return lines, new_folder(spark, "landing")


def test_restarted_load_keeps_each_line_once(spark, split_feed):
    lines, landing = split_feed
    run = new_folder(spark, "restart_load")
    _land(spark, lines, landing, 1, 30)
    stream = feed_stream.feed_stream(spark, landing + "/*", files_per_trigger=1)
    feed_stream.load_feed(stream, f"{run}/wh", f"{run}/ckpt")
    _land(spark, lines, landing, 31, 60)
    _land(spark, lines, landing, 61, 90)
    feed_stream.load_feed(feed_stream.feed_stream(spark, landing + "/*", files_per_trigger=1), f"{run}/wh", f"{run}/ckpt")
    feed_stream.load_feed(feed_stream.feed_stream(spark, landing + "/*", files_per_trigger=1), f"{run}/wh", f"{run}/ckpt")
    got = sorted(tuple(r) for r in feed_stream.loaded_lines(spark, f"{run}/wh").collect())
    loadable = lines.where(
        "customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL "
        "AND product_category IS NOT NULL AND sale_date IS NOT NULL"
    )
    want = sorted(
        tuple(r)
        for r in loadable.selectExpr(
            "batch_no", "transaction_id", "to_date(sale_date) AS sale_day", "customer_id", "gender", "age",
            "product_category", "quantity", "price_per_unit", "total_amount",
        ).collect()
    )
    assert got == want
    from tillstar.plans import feed

    wh = feed.read_appendable(spark, f"{run}/wh")
    for dim, key, attrs in [
        (wh.customers, "customer_key", ["customer_id", "gender", "age"]),
        (wh.products, "product_key", ["product_category"]),
        (wh.dates, "date_key", ["full_date"]),
    ]:
        n = dim.count()
        assert dim.select(key).distinct().count() == n == dim.select(*attrs).distinct().count()


def test_restarted_aggregates_count_each_line_once(spark, small_dir):
    lines = read_feed(spark, small_dir)
    landing = new_folder(spark, "landing_agg")
    run = new_folder(spark, "restart_agg")

    def stream():
        return feed_stream.feed_stream(spark, landing + "/*", files_per_trigger=1)

    _land(spark, lines, landing, 1, 45)
    feed_stream.stream_daily_sales(stream(), f"{run}/daily", f"{run}/ckpt_daily")
    feed_stream.stream_kpi_totals(stream(), f"{run}/kpi", f"{run}/ckpt_kpi")
    _land(spark, lines, landing, 46, 70)
    _land(spark, lines, landing, 71, 90)
    daily = feed_stream.stream_daily_sales(stream(), f"{run}/daily", f"{run}/ckpt_daily")
    kpi = feed_stream.stream_kpi_totals(stream(), f"{run}/kpi", f"{run}/ckpt_kpi")
    again = feed_stream.stream_daily_sales(stream(), f"{run}/daily", f"{run}/ckpt_daily")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in daily.collect())
    batch_daily = feed_stream.daily_sales_totals(lines)
    assert sorted(tuple(r) for r in daily.collect()) == sorted(tuple(r) for r in batch_daily.collect())
    batch_kpi = feed_stream.with_cumulative_sales(feed_stream.batch_totals(lines))
    assert [tuple(r) for r in kpi.collect()] == [tuple(r) for r in batch_kpi.collect()]


def test_restarted_alerts_are_written_once(spark, small_dir):
    lines = read_feed(spark, small_dir)
    fact = jobs.warehouse(spark, small_dir).fact
    landing = new_folder(spark, "landing_alerts")
    run = new_folder(spark, "restart_alerts")

    def stream():
        return feed_stream.feed_stream(spark, landing + "/*", files_per_trigger=1)

    _land(spark, lines, landing, 1, 40)
    feed_stream.stream_outlier_alerts(stream(), fact, f"{run}/alerts", f"{run}/ckpt")
    _land(spark, lines, landing, 41, 90)
    feed_stream.stream_outlier_alerts(stream(), fact, f"{run}/alerts", f"{run}/ckpt")
    got = feed_stream.stream_outlier_alerts(stream(), fact, f"{run}/alerts", f"{run}/ckpt")
    mean, sd = feed_stream.historical_statistics(fact)
    want = feed_stream.outlier_alerts(lines, mean, sd)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
