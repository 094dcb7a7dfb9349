"""Star build and quality checks agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.plans import quality, reports, star

CASES = [
    (jobs.dim_customer, star.DIM_CUSTOMER_SQL, False),
    (jobs.dim_product, star.DIM_PRODUCT_SQL, False),
    (jobs.dim_date, star.DIM_DATE_SQL, False),
    (jobs.fact_sales, star.FACT_SALES_SQL, False),
    (jobs.dim_product_loose_collation, star.DIM_PRODUCT_LOOSE_COLLATION_SQL, False),
    (jobs.build_warehouse, star.BUILD_WAREHOUSE_SQL, False),
    (jobs.merge_duplicate_customers, star.MERGE_DUPLICATE_CUSTOMERS_SQL, False),
    (jobs.duplicate_customers, quality.DUPLICATE_CUSTOMERS_SQL, False),
    (jobs.duplicate_date_keys, quality.DUPLICATE_DATE_KEYS_SQL, False),
    (jobs.unmatched_staging_rows, quality.UNMATCHED_STAGING_ROWS_SQL, False),
    (jobs.staging_exact_duplicates, quality.STAGING_EXACT_DUPLICATES_SQL, False),
    (jobs.customer_versions, quality.CUSTOMER_VERSIONS_SQL, False),
    (jobs.run_quality_checks, quality.RUN_QUALITY_CHECKS_SQL, False),
    (jobs.amount_mismatches, quality.AMOUNT_MISMATCHES_SQL, False),
    (jobs.transaction_totals, reports.TRANSACTION_TOTALS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql, ordered):
    assert_matches(job(spark, sf_dir), duck, sql, ordered=ordered)


def test_dates_do_not_depend_on_the_session_time_zone(spark, sf_dir, duck):
    from tillstar.plans import feed
    from tillstar.sources.tables import read_feed, read_staging

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        stg = read_staging(spark, sf_dir)
        assert_matches(star.dim_date(stg), duck, star.DIM_DATE_SQL)
        assert_matches(feed.feed_late_rows(read_feed(spark, sf_dir), stg), duck, feed.FEED_LATE_ROWS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_loose_classes_account_for_every_exact_member(spark, sf_dir):
    from tillstar.sources.tables import read_staging

    stg = read_staging(spark, sf_dir)
    loose = star.dim_product_loose_collation(stg)
    total = loose.agg({"spellings": "sum", "staging_rows": "sum"}).first()
    assert total["sum(spellings)"] == star.dim_product(stg).count()
    assert total["sum(staging_rows)"] == stg.count()


def test_a_looser_collation_merges_spellings(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from tillstar.plans.star import build_warehouse
    from tillstar.sources.tables import read_staging

    stg = read_staging(spark, small_dir)
    # Made up for the test: every other line spells its category in capitals with a trailing space.
    other = F.concat(F.upper("product_category"), F.lit(" "))
    mixed = stg.withColumn("product_category", F.when(F.col("transaction_id") % 2 == 0, other).otherwise(F.col("product_category")))
    exact, _ = build_warehouse(mixed, str(tmp_path / "exact"))
    loose, _ = build_warehouse(mixed, str(tmp_path / "loose"), collation="UTF8_LCASE_RTRIM")
    folded = lambda df: df.select(F.rtrim(F.lower("product_category"))).distinct().count()
    assert loose.products.count() == folded(stg) < exact.products.count()
    assert loose.fact.count() == exact.fact.count()
    total = lambda wh: wh.fact.agg(F.sum("total_amount")).first()[0]
    assert total(loose) == total(exact)
