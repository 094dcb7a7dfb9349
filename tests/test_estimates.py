"""Estimates stay within the errors they promise; models behave on known inputs."""

from __future__ import annotations

from tillstar import jobs
from tillstar.plans import forecast
from tillstar.plans.reports import SALES_ROWS_SQL
from tillstar.plans.star import Warehouse


def test_distinct_customers_within_five_percent(spark, sf_dir, duck):
    exact = dict(
        ((y, m), n)
        for y, m, n in duck.execute(
            f"WITH {SALES_ROWS_SQL} SELECT year(sale_day), month(sale_day), COUNT(DISTINCT customer_id) FROM sales GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.year, r.month): r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, sf_dir, duck):
    amounts = {}
    for cat, amt in duck.execute(
        f"WITH {SALES_ROWS_SQL} SELECT product_category, CAST(total_amount AS DOUBLE) FROM sales WHERE total_amount IS NOT NULL"
    ).fetchall():
        amounts.setdefault(cat, []).append(amt)
    rows = jobs.approx_amount_quantiles(spark, sf_dir).collect()
    assert {r.product_category for r in rows} == set(amounts)
    for r in rows:
        xs = amounts[r.product_category]
        n = len(xs)
        for p, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in xs
            assert sum(x <= v for x in xs) >= (p - 0.01) * n
            assert sum(x < v for x in xs) <= (p + 0.01) * n


def test_top_customers_by_share(spark, sf_dir, duck):
    per = dict(duck.execute(f"WITH {SALES_ROWS_SQL} SELECT customer_id, CAST(SUM(total_amount) AS DOUBLE) FROM sales GROUP BY 1").fetchall())
    total = sum(v for v in per.values() if v is not None)
    got = {r.customer_id: r.estimated_sales for r in jobs.approx_top_customers(spark, sf_dir).collect()}
    must = {c for c, v in per.items() if v is not None and v >= 0.01 * total}
    assert must <= set(got)
    assert all(per[c] >= 0.005 * total and abs(got[c] - per[c]) <= 0.001 * total for c in got)


def test_sampled_kpis_near_truth(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    est = jobs.sampled_kpi_estimate(spark, folder).first()
    fact = jobs.warehouse(spark, folder).fact
    rows = fact.count()
    sums = fact.selectExpr("CAST(SUM(total_amount) AS DOUBLE) s", "CAST(SUM(quantity) AS DOUBLE) q").first()
    assert rows >= 100_000
    assert abs(est.est_rows - rows) <= 0.1 * rows
    assert abs(est.est_total_sales - sums.s) <= 0.1 * abs(sums.s)
    assert abs(est.est_quantity - sums.q) <= 0.1 * abs(sums.q)


def test_segments_cover_every_customer_once(spark, small_dir):
    seg = [r.customer_id for r in jobs.customer_segments(spark, small_dir).select("customer_id").collect()]
    wh = jobs.warehouse(spark, small_dir)
    buyers = wh.fact.join(wh.customers, "customer_key").select("customer_id").distinct().collect()
    assert sorted(seg) == sorted(r.customer_id for r in buyers)


def test_forecast_extends_a_linear_seasonless_series(spark):
    rows = [("Books", 2023, m, 100.0 + 10 * m) for m in range(1, 13)]
    hist = spark.createDataFrame(rows, "product_category string, year int, month int, y double")
    hist = hist.selectExpr("*", "year * 12 + month - 1 AS t")
    trend_only = forecast.monthly_sales_forecast_from_history(hist, 2).collect()
    assert [(r.year, r.month) for r in trend_only] == [(2024, 1), (2024, 2)]
    assert [round(r.forecast_sales, 6) for r in trend_only] == [230.0, 240.0]


def test_forecast_has_horizon_rows_per_category(spark, small_dir):
    out = jobs.monthly_sales_forecast(spark, small_dir)
    cats = jobs.warehouse(spark, small_dir).fact.select("product_key").distinct().count()
    assert out.count() == 3 * cats


def test_forecast_recovers_a_seasonal_series(spark):
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.0, 1.1, 1.0, 0.9, 1.1]
    rows = [("Toys", y, m, 1000.0 * season[m - 1]) for y in (2022, 2023) for m in range(1, 13)]
    hist = spark.createDataFrame(rows, "product_category string, year int, month int, y double")
    hist = hist.selectExpr("*", "year * 12 + month - 1 AS t")
    got = forecast.monthly_sales_forecast_from_history(hist, 3).collect()
    assert [(r.year, r.month) for r in got] == [(2024, 1), (2024, 2), (2024, 3)]
    assert [round(r.forecast_sales, 6) for r in got] == [round(1000.0 * s, 6) for s in season[:3]]
