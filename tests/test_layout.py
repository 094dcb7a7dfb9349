"""Layouts keep rows intact and let reads skip what they do not need."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.plans import layout, profiling
from tillstar.sources import legacy_import
from tillstar.sources.storage import new_folder

CASES = [
    (jobs.date_range_partition, layout.DATE_RANGE_PARTITION_SQL),
    (jobs.load_partitioned_fact, layout.PARTITIONED_FACT_SQL),
    (jobs.partitioned_fact_window, layout.PARTITIONED_FACT_WINDOW_SQL),
    (jobs.cluster_fact, layout.CLUSTER_FACT_SQL),
    (jobs.customer_lookup, layout.CUSTOMER_LOOKUP_SQL),
    (jobs.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    (jobs.refresh_metadata, profiling.REFRESH_METADATA_SQL),
    (jobs.stage_sales_import, legacy_import.STAGE_SALES_IMPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql):
    assert_matches(job(spark, sf_dir), duck, sql)


def test_range_boundaries_belong_to_the_right(spark):
    days = [dt.date(2021, 12, 30), dt.date(2021, 12, 31), dt.date(2022, 12, 31), dt.date(2023, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in days], "sale_date date")
    got = [r.partition_no for r in layout.date_range_partition(df).collect()]
    assert got == [1, 2, 3, 4, None]


def test_window_read_prunes_partitions(spark, sf_dir):
    window = jobs.partitioned_fact_window(spark, sf_dir)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_no" in plan
    assert "partition_no#" in plan and ">= 2" in plan and "<= 3" in plan
    assert {r.partition_no for r in window.select("partition_no").distinct().collect()} <= {2, 3}


def test_partitioned_fact_refuses_broken_keys(spark, sf_dir):
    rows = layout.partitioned_fact(jobs.warehouse(spark, sf_dir))
    doubled = rows.unionByName(rows.limit(1))
    with pytest.raises(ValueError):
        layout.store_partitioned_fact(doubled, new_folder(spark, "broken"))


def test_lookup_pushes_the_ids_to_the_scan(spark, sf_dir):
    plan = jobs.customer_lookup(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(customer_id" in plan


def test_bucketed_fact_joins_without_shuffle(spark, sf_dir):
    fact = jobs.warehouse(spark, sf_dir).fact
    a = layout.bucket_fact(fact, "bucketed_fact_a", new_folder(spark, "bucket_a"), 8)
    b = layout.bucket_fact(fact, "bucketed_fact_b", new_folder(spark, "bucket_b"), 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b.select("date_key", b.sales_id.alias("other")), "date_key")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan
    assert a.count() == fact.count()


def _file_ranges(df, column):
    import pyspark.sql.functions as F

    spans = df.groupBy(F.input_file_name().alias("f")).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return sorted((r.lo, r.hi) for r in spans.collect())


def test_clustered_files_hold_disjoint_date_ranges(spark, sf_dir):
    ranges = _file_ranges(jobs.cluster_fact(spark, sf_dir), "date_key")
    assert len(ranges) > 1
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_lookup_files_hold_disjoint_id_ranges(spark, sf_dir):
    path = new_folder(spark, "lookup_ranges")
    layout.store_customer_lookup(jobs.warehouse(spark, sf_dir).customers, path)
    ranges = _file_ranges(spark.read.parquet(path).where("customer_id IS NOT NULL"), "customer_id")
    assert len(ranges) > 1
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))
