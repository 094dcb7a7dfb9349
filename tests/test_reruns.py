"""Second runs, late batches and changed inputs."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.functions.rows import loose_text
from tillstar.plans import dashboard, feed, forecast
from tillstar.sources import legacy_import
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_feed
from tillstar.streaming import feed_stream
from tests.compare import rows_equal


@pytest.fixture()
def own_dir(small_dir, tmp_path):
    """A copy of the smallest input that a test may change."""
    for name in ("stg_sales", "sales_feed", "sales_export_text", "slicer_selections"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_late_batch_gets_new_keys(spark, small_dir):
    lines, location = read_feed(spark, small_dir), new_folder(spark, "late_batch")
    feed.start_appendable(spark, location, None)
    for batches in ([1, 2, 3, 5], [4], [6]):
        feed.append_sales_batches(lines.where(F.col("batch_no").isin(batches)), location)
    wh = feed.read_appendable(spark, location)
    for table, key in ((wh.fact, "sales_id"), (wh.customers, "customer_key"), (wh.products, "product_key"), (wh.dates, "date_key")):
        assert table.count() == table.select(key).distinct().count() > 0


def test_changed_staging_changes_the_next_report(spark, own_dir):
    before = jobs.fact_sales(spark, own_dir).count()
    half = spark.read.parquet(f"{own_dir}/stg_sales.parquet").limit(100).toPandas()
    half.to_parquet(f"{own_dir}/stg_sales.parquet", coerce_timestamps="us")
    assert 0 < jobs.fact_sales(spark, own_dir).count() <= 100 < before


def test_second_run_appends_nothing(spark, own_dir):
    first = jobs.append_sales_batch(spark, own_dir).collect()
    assert jobs.append_sales_batch(spark, own_dir).collect() == first and first
    assert jobs.customer_lookup(spark, own_dir).collect() == jobs.customer_lookup(spark, own_dir).collect()


def test_stream_refuses_another_checkpoint(spark, own_dir):
    run = new_folder(spark, "two_checkpoints")
    lines = lambda: feed_stream.feed_stream(spark, own_dir, file_glob="sales_feed.parquet")
    feed_stream.load_feed(lines(), f"{run}/warehouse", f"{run}/one")
    with pytest.raises(ValueError, match="checkpoint"):
        feed_stream.load_feed(lines(), f"{run}/warehouse", f"{run}/two")


def test_repeated_months_count_once(spark, small_dir):
    views = "selection_id long, selection_name string, months array<int>, categories array<string>, days array<int>"
    picks = spark.createDataFrame([(1, "once", [11], None, None), (2, "twice", [11, 11], None, None)], views)
    once, twice = dashboard.dashboard_cards(jobs.warehouse(spark, small_dir), picks).orderBy("selection_id").collect()
    assert once[1:] == twice[1:] and once.total_transactions > 0


def test_batch_without_loadable_lines_has_a_row(spark):
    # Made-up lines: batch 2 holds only a line without a customer.
    day = dt.datetime(2025, 1, 1)
    rows = [(1, 7, day, "L1", "Female", 30, "Books", 1, 5.0), (2, 8, day, None, "Female", 30, "Books", 1, 6.0)]
    names = "batch_no int, transaction_id long, sale_date timestamp_ntz, customer_id string, gender string, age int, product_category string, quantity int, total_amount double"
    got = feed_stream.with_cumulative_sales(feed_stream.batch_totals(spark.createDataFrame(rows, names))).collect()
    assert [(r.batch_no, r.batch_sales and float(r.batch_sales), r.batch_transactions) for r in got] == [(1, 5.0, 1), (2, None, 0)]


def test_fields_that_end_in_a_newline_are_invalid(spark):
    row = {f.name: None for f in legacy_import.EXPORT_SCHEMA}
    cases = {"transaction_id": "12\n", "sale_date": "2020-01-02\n", "total_amount": "1.50\n"}
    rows = [tuple((row | {"record_no": i, c: v}).values()) for i, (c, v) in enumerate(cases.items())]
    parsed = legacy_import.parse_export(spark.createDataFrame(rows, legacy_import.EXPORT_SCHEMA)).orderBy("record_no")
    assert [r.first_failure for r in parsed.collect()] == list(cases)


def test_loose_text_folds_each_character(spark):
    df = spark.createDataFrame([("ΣΑΣ",), ("σασ  ",), ("Toys \n",)], "t string").select(loose_text("t").alias("t"))
    assert [r.t for r in df.collect()] == ["σασ", "σασ", "toys \n"]


def test_every_category_is_forecast_for_the_same_future_months(spark):
    rows = [("Books", 2023, m, 2023 * 12 + m - 1, 100.0) for m in range(1, 13)] + [("Games", 2023, 2, 2023 * 12 + 1, 50.0)]
    hist = spark.createDataFrame(rows, "product_category string, year int, month int, t int, y double")
    got = forecast.monthly_sales_forecast_from_history(hist, 3).collect()
    assert {(r.product_category, r.year, r.month) for r in got} == {(c, 2024, m) for c in ("Books", "Games") for m in (1, 2, 3)}


def test_months_without_sales_are_forecast_as_zero(spark):
    # Made-up sales: Books never sell in March, Games were returned in full, Toys sell 100 every month.
    rows = []
    for t in range(2021 * 12, 2024 * 12):
        month = t % 12 + 1
        for category, y in (("Books", 0.0 if month == 3 else 110.0), ("Games", 0.0), ("Toys", 100.0)):
            rows.append((category, t // 12, month, t, y))
    hist = spark.createDataFrame(rows, "product_category string, year int, month int, t int, y double")
    got = {(r.product_category, r.month): r.forecast_sales for r in forecast.monthly_sales_forecast_from_history(hist, 3).collect()}
    assert got["Books", 3] == 0 and all(got["Games", m] == 0 for m in (1, 2, 3))
    assert got["Books", 1] == pytest.approx(110) and got["Toys", 3] == pytest.approx(100)


def test_feed_stored_as_a_folder_streams_like_a_file(spark, own_dir, tmp_path):
    other = tmp_path / "as_folder"
    other.mkdir()
    shutil.copyfile(f"{own_dir}/stg_sales.parquet", other / "stg_sales.parquet")
    spark.read.parquet(f"{own_dir}/sales_feed.parquet").repartition(3).write.parquet(f"{other}/sales_feed.parquet")
    for job in (jobs.stream_feed_load, jobs.stream_daily_sales, jobs.stream_kpi_totals, jobs.stream_outlier_alerts):
        from_file = job(spark, own_dir).collect()
        for _ in range(2):  # the second run starts again from the checkpoint
            ok, why = rows_equal(job(spark, str(other)).collect(), from_file)
            assert ok and from_file, why
