"""Basket rules, repurchase scores, set-aside feed lines and running report totals."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches, rows_equal
from tests.fixtures import duck_for
from tillstar import jobs
from tillstar.plans import baskets, feed, report_totals, repurchase
from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_feed, read_staging


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck_for(small_dir)


def test_basket_rules(spark, small_dir, small_duck):
    rules = jobs.category_basket_rules(spark, small_dir)
    assert_matches(rules, small_duck, baskets.CATEGORY_BASKET_RULES_SQL)
    both = {(r.category, r.other_category): (r.baskets, r.support, r.lift) for r in rules.collect()}
    assert both and all(both[b, a] == told for (a, b), told in both.items())


def test_repurchase_scores(spark, sf_dir):
    stg, (cutoff, end) = read_staging(spark, sf_dir), jobs.NEXT_QUARTER
    got = repurchase.repurchase_prediction(stg, cutoff, end).toPandas()
    days = repurchase.buying_days(stg).where(F.col("day") < F.lit(cutoff)).groupBy("customer_id").count().toPandas()
    got = got.merge(days, on="customer_id")
    assert len(got) == len(days) and got.score.between(0, 1).all()

    def area(score):
        """Share of (buyer, other) pairs in the right order, ties counting half."""
        ranks, buyers = score.rank(), got.bought.sum()
        return (ranks[got.bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(got) - buyers))

    assert area(got.score) >= area(got["count"]) - 0.02
    assert abs(got.score.mean() - got.bought.mean()) <= 0.1
    earlier = repurchase.repurchase_prediction(stg.where(F.col("sale_date") < F.lit(cutoff)), cutoff, end).toPandas()
    both = got.merge(earlier, on="customer_id")
    assert len(both) == len(got) and (both.score_x - both.score_y).abs().max() < 1e-6 and not earlier.bought.any()


def test_repurchase_without_history(spark, small_dir):
    stg = read_staging(spark, small_dir).where(F.col("sale_date") >= F.lit(dt.date(2024, 1, 1)))
    scores = repurchase.repurchase_prediction(stg, *jobs.NEXT_QUARTER).select("score").distinct().collect()
    assert [r.score for r in scores] == [0.5]


def test_feed_quarantine(spark, small_dir, small_duck):
    for _ in range(2):
        aside = jobs.feed_quarantine(spark, small_dir)
        assert_matches(aside, small_duck, feed.FEED_QUARANTINE_SQL)
    counts = aside.groupBy("batch_no").count().join(jobs.feed_batch_summary(spark, small_dir), "batch_no", "right")
    assert counts.where("coalesce(count, 0) + loadable_rows <> rows_received").isEmpty()


def test_report_totals_grow_by_loads(spark, small_dir, small_duck):
    location, lines = new_folder(spark, "totals"), read_feed(spark, small_dir).withColumn("load_id", F.col("batch_no"))
    lines = lines.select(*STAGING_COLUMNS, "load_id")
    assert report_totals.add_loads(lines.where("load_id > 60"), location) == 30
    assert report_totals.add_loads(lines.where("load_id > 30"), location) == 30
    everything = report_totals.refresh_sales_reports(read_staging(spark, small_dir), read_feed(spark, small_dir), location)
    assert_matches(everything, small_duck, report_totals.REFRESH_SALES_REPORTS_SQL)
    assert report_totals.add_loads(lines, location) == 0


def brute_force_keys(rows, names):
    rows = set(rows)
    unique = lambda s: len({tuple(r[i] for i in s) for r in rows}) == len(rows)
    found = []
    for size in range(len(names) + 1):
        for s in itertools.combinations(range(len(names)), size):
            if unique(s) and not any(set(f) <= set(s) for f in found):
                found.append(s)
    return sorted([names[i] for i in s] for s in found)


def test_all_key_layout_skips_files(spark, sf_dir):
    fact = jobs.fact_sales(spark, sf_dir)
    stored = jobs.layout.cluster_fact_all_keys(fact, new_folder(spark, "all_keys"))
    ok, why = rows_equal(stored.select(fact.columns).orderBy("sales_id").take(3000), fact.orderBy("sales_id").take(3000))
    assert ok and stored.count() == fact.count(), why
    for r in jobs.layout.files_per_filter(stored).collect():
        ends = stored.groupBy(F.input_file_name()).agg(F.min(r.key_column), F.max(r.key_column)).collect()
        values = [v[0] for v in stored.select(r.key_column).distinct().collect()]
        assert r.files == len(ends) >= 64 and r.key_values == len(values)
        assert r.mean_files_read == pytest.approx(sum(low <= v <= high for v in values for _, low, high in ends) / len(values))
        assert r.mean_files_read <= r.files / 2
