"""Sorts and groupings of sale lines are dealt to more tasks as their tables grow."""

from __future__ import annotations

import pytest

from tillstar import jobs
from tillstar.operators import sizing
from tillstar.operators.keys import dense_keys
from tillstar.plans import feed, history, quality, star
from tillstar.sources.tables import read_feed, read_staging
from tillstar.streaming import feed_stream


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**12)


def test_numbered_rows_have_a_known_size(spark, small_dir):
    """Otherwise a join with a small numbered table would shuffle the large side."""
    stg = read_staging(spark, small_dir)
    numbered = dense_keys(stg.select("product_category").distinct(), "k", ["product_category"])
    assert 0 < sizing.input_bytes(numbered) < 2**16


def test_fact_lines_are_sorted_without_texts(spark, small_dir):
    wh = star.build_star(read_staging(spark, small_dir))
    plan = wh.fact._jdf.queryExecution().analyzed().toString()
    assert "customer_key" in plan and "customer_id" not in plan


def test_exact_duplicates(spark, small_dir, small_tasks):
    assert quality.staging_exact_duplicates(read_staging(spark, small_dir)).rdd.getNumPartitions() > 8


def test_resent_lines(spark, small_dir, small_tasks):
    found = feed.feed_resent_rows(read_feed(spark, small_dir), read_staging(spark, small_dir))
    assert found.rdd.getNumPartitions() > 8


def test_sales_history(spark, small_dir, small_tasks):
    stg = read_staging(spark, small_dir)
    none = stg.limit(0).selectExpr("1L AS line_id", "*")
    assert history.sales_history(stg, stg, stg, none).rdd.getNumPartitions() > 8


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merged_customers(spark, small_dir, small_tasks, no_broadcast):
    merged = quality.merge_duplicate_customers(jobs.warehouse(spark, small_dir))
    assert merged.fact.rdd.getNumPartitions() > 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_by_task_equals_plain_join(spark, small_dir, small_tasks, no_broadcast, how):
    lines = read_staging(spark, small_dir).select("transaction_id", "customer_id", "age")
    members = lines.where("age > 40").select("customer_id", "age").distinct().selectExpr("*", "hash(customer_id, age) AS h")
    got = sizing.joined_by_task(lines, members, ["customer_id", "age"], how)
    want = lines.join(members, ["customer_id", "age"], how)
    assert got.rdd.getNumPartitions() > 8 and got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_numbered_rows_keep_the_columns_asked_for(spark):
    df = spark.createDataFrame([(2, "a"), (1, "b"), (None, "c")], "at int, name string")
    numbered = dense_keys(df, "k", ["at"], keep=["name"])
    assert sorted(map(tuple, numbered.collect())) == [(1, "c"), (2, "b"), (3, "a")]


def test_streamed_lines_have_a_known_size(spark, small_dir, monkeypatch, tmp_path):
    sizes = []
    monkeypatch.setattr(feed, "append_lines", lambda rows, location: sizes.append(sizing.input_bytes(rows)))
    lines = feed_stream.feed_stream(spark, small_dir, file_glob="sales_feed.parquet")
    feed_stream.load_feed(lines, str(tmp_path / "warehouse"), str(tmp_path / "checkpoint"))
    assert sizes and min(sizes) > 0
