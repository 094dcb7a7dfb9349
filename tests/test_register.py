"""Register deliveries, the legacy backfill and the history built from all of them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches
from tests.fixtures import duck_for
from tillstar import jobs
from tillstar.plans import backfill, feed, history, register
from tillstar.schemas import REGISTER_SCHEMA
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_register


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck_for(small_dir)


def version(line, revision, amount, voided=False, day=1, file="a.csv"):
    """A made-up version of a sale line."""
    at = dt.datetime(2025, 4, day, 3)
    return line, revision, voided, at, file, 9, at, "L1", "Female", 30, "Books", 1, amount, amount


def test_current_lines_in_any_order(spark, small_dir, small_duck):
    lines = read_register(spark, small_dir)
    day = F.dayofmonth("delivered_at")
    location = new_folder(spark, "register_order")
    for part in (day > 20, day <= 10, day >= 1):  # the last one delivers everything again
        assert register.merge_deliveries(lines.where(part), location, buckets=8) > 0
        assert register.merge_deliveries(lines.where(part), location, buckets=8) == 0
    assert_matches(register.current_lines(spark, location), small_duck, register.MERGE_REGISTER_REVISIONS_SQL)


def test_late_older_version_changes_nothing(spark):
    from decimal import Decimal as D

    location, made = new_folder(spark, "register_late"), lambda *rows: spark.createDataFrame(rows, REGISTER_SCHEMA)
    first = made(version(1, 2, D("5.00")), version(2, 3, D("7.00"), voided=True), *(version(i, 1, D("1.00")) for i in range(3, 60)))
    assert register.merge_deliveries(first, location, buckets=16) > 8
    before = sorted(register.current_lines(spark, location).collect())
    late = made(version(1, 1, D("4.00"), day=2, file="b.csv"), version(2, 2, D("6.00"), day=2, file="b.csv"))
    assert register.merge_deliveries(late, location, buckets=16) <= 2  # only the touched buckets are rewritten
    after = sorted(register.current_lines(spark, location).collect())
    assert after == before and {r.line_id for r in after} == {1, *range(3, 60)}


def test_backfill_accounts_for_every_record(spark, small_dir, small_duck):
    account = jobs.backfill_legacy_sales(spark, small_dir)
    assert_matches(account, small_duck, backfill.BACKFILL_LEGACY_SALES_SQL)
    rows = account.collect()
    assert all(r.records == r.invalid_records + r.repeated_records + r.unmatched_records + r.loaded_records for r in rows)
    location = jobs.steady_folder(spark, "legacy_backfill", small_dir) + "/warehouse"
    stored = feed.read_appendable(spark, location).fact.orderBy("sales_id").collect()
    base = jobs.fact_sales(spark, small_dir).orderBy("sales_id").collect()
    assert [r[:8] for r in stored[: len(base)]] == [tuple(r) for r in base]
    assert len(stored) - len(base) == sum(r.loaded_records for r in rows)
    jobs.backfill_legacy_sales(spark, small_dir)
    assert feed.read_appendable(spark, location).fact.count() == len(stored)


def test_history_holds_each_line_once(spark, small_dir, small_duck):
    sql = history.consolidate_sales_history_sql(register.MERGE_REGISTER_REVISIONS_SQL)
    assert_matches(jobs.consolidate_sales_history(spark, small_dir), small_duck, sql)
