"""Stored warehouses are named in the catalog and profiled from it."""

from __future__ import annotations

from tillstar.operators.profile import catalog_tables, profile_columns
from tillstar.plans import star
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import read_staging


def test_catalog_build_profile_and_rebuild(spark, small_dir):
    stg = read_staging(spark, small_dir)
    location = new_folder(spark, "catalog_wh")
    wh, counts = star.build_warehouse(stg, location, namespace="catalog_test")
    first = sorted(tuple(r) for r in wh.customers.collect())
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("scratch_view")
    tables = catalog_tables(spark, "catalog_test", skip=("dw_metadata",))
    assert sorted(tables) == ["dim_customer", "dim_date", "dim_product", "fact_sales"]
    profile = {(r.table_name, r.column_name): r.column_value_count for r in profile_columns(spark, tables).collect()}
    assert profile[("fact_sales", "sales_id")] == wh.fact.count()
    assert profile[("dim_customer", "customer_id")] == wh.customers.where("customer_id IS NOT NULL").count()
    again, _ = star.build_warehouse(stg, location, namespace="catalog_test")
    assert sorted(tuple(r) for r in again.customers.collect()) == first


def test_profile_of_awkward_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, None), (None, "x")], "`a b` int, `a.b` string")
    empty = spark.createDataFrame([], "k bigint")
    rows = {(r.table_name, r.column_name): (r.data_type, r.column_value_count)
            for r in profile_columns(spark, {"odd": odd, "empty": empty}).collect()}
    assert rows == {("odd", "a b"): ("int", 1), ("odd", "a.b"): ("string", 1), ("empty", "k"): ("bigint", 0)}


def test_namespace_metadata_keeps_every_snapshot(spark, small_dir):
    import datetime as dt

    from tillstar.plans.profiling import metadata_history, refresh_namespace_metadata

    stg = read_staging(spark, small_dir)
    star.build_warehouse(stg, new_folder(spark, "meta_wh"), namespace="meta_test")
    path = new_folder(spark, "dw_metadata")
    first = refresh_namespace_metadata(spark, "meta_test", path, dt.datetime(2027, 1, 1))
    second = refresh_namespace_metadata(spark, "meta_test", path, dt.datetime(2027, 1, 2))
    assert first.count() == second.count() == 21
    history = metadata_history(spark, path)
    assert history.select("snapshot").distinct().count() == 2
    assert {r.created_date.day for r in history.select("created_date").distinct().collect()} == {1, 2}


def test_metadata_stamp_ignores_the_session_time_zone(spark):
    import datetime as dt

    from tillstar.operators.profile import stamped

    base = spark.createDataFrame([("t", "c", "int", 1)], "table_name string, column_name string, data_type string, column_value_count bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = stamped(base, dt.datetime(2027, 1, 1)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.created_date == dt.datetime(2027, 1, 1) == row.last_modified_date


def test_shared_root_without_a_checkpoint_setting(spark, monkeypatch):
    from tillstar.sources import storage

    monkeypatch.setattr(storage, "_ROOTS", {})
    original = spark.conf.get

    def unset(key, default=None):
        return default if key == "spark.checkpoint.dir" else original(key, default)

    monkeypatch.setattr(spark.conf, "get", unset)
    root = storage.shared_root(spark)
    assert root and storage.shared_root(spark) == root
    assert storage.new_folder(spark, "x").startswith(root + "/tillstar/x-")
