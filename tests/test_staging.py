"""Staging inspection, retyping and the legacy text import."""

from __future__ import annotations

from collections import Counter

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.sources import legacy_import
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import RETYPE_TRANSACTION_ID_SQL



def test_retype_keeps_every_row(spark, sf_dir, duck):
    df = jobs.retype_transaction_id(spark, sf_dir)
    assert dict(df.dtypes)["transaction_id"] == "string"
    assert_matches(df, duck, RETYPE_TRANSACTION_ID_SQL)


def test_preview_is_a_sub_multiset(spark, sf_dir, duck):
    got = Counter(tuple(r) for r in jobs.preview_staging(spark, sf_dir).collect())
    assert sum(got.values()) == 100
    full = Counter(duck.execute("SELECT * FROM stg_sales").fetchall())
    assert all(full[row] >= n for row, n in got.items())


def test_import_quarantines_the_first_failing_field(spark):
    # Made-up export records, some deliberately malformed.
    rows = [
        (1, "q1.csv", " 11 ", "2020-01-05", "L1", "Male", "30", " Books ", "2", "10.00", "20.00"),
        (2, "q1.csv", "12", "2020-02-30", "L2", "", "x", "Toys", "1", "5.5", "5.5"),
        (3, "q1.csv", "13", "2020-03-01 24:00:00", "L3", "F", "41", "Toys", "1", "1.00", "1.00"),
        (4, "q1.csv", "14", "2020-03-01 23:59:59", "L4", "F", "41", "Toys", "1.5", "1.00", "1.00"),
        (5, "q1.csv", "15", "2020-03-02", "L5", "M", "20", "Toys", "1", "$1.00", "1,000.00"),
        (6, "q1.csv", "-", "N/A", "L6", "M", "20", "Toys", "1", "1.001", "100000000.00"),
        (7, "q1.csv", "", "2020-03-03", "  ", "M", "", "Toys", "", "99999999.99", "-3.1"),
    ]
    raw = spark.createDataFrame(rows, legacy_import.EXPORT_SCHEMA)
    run = new_folder(spark, "import_test")
    staged = legacy_import.stage_export(raw, f"{run}/ok", f"{run}/bad")
    good = {r.record_no: r for r in staged.collect()}
    assert sorted(good) == [1, 7]
    assert good[1].transaction_id == 11 and good[1].product_category == "Books"
    assert good[7].customer_id is None and good[7].quantity is None
    bad = {r.record_no: r.failing_field for r in spark.read.parquet(f"{run}/bad").collect()}
    assert bad == {2: "sale_date", 3: "sale_date", 4: "quantity", 5: "price_per_unit", 6: "transaction_id"}


def test_insert_by_name_casts_and_reorders(spark):
    from decimal import Decimal

    import pytest
    from pyspark.errors import ArithmeticException

    from tillstar.sources.tables import create_table, insert_by_name

    spark.sql("CREATE NAMESPACE IF NOT EXISTS insert_test")
    create_table(
        spark, "insert_test.cards", "selection_id BIGINT, total_sales DECIMAL(10,2), note STRING",
        new_folder(spark, "insert_table"),
    )
    rows = spark.createDataFrame([(12.5, 3)], "total_sales double, selection_id int")
    insert_by_name(rows, "insert_test.cards")
    assert [tuple(r) for r in spark.table("insert_test.cards").collect()] == [(3, Decimal("12.50"), None)]
    too_big = spark.createDataFrame([(1e12, 4)], "total_sales double, selection_id int")
    with pytest.raises(ArithmeticException):
        insert_by_name(too_big, "insert_test.cards")


def test_insert_fills_defaults_and_refuses_bad_keys(spark):
    import pytest

    from tillstar.sources.tables import create_table, insert_by_name

    spark.sql("CREATE NAMESPACE IF NOT EXISTS insert_test")
    ddl = "line BIGINT, store STRING DEFAULT 'main', units INT DEFAULT 1 + 1, note STRING"
    create_table(spark, "insert_test.lines", ddl, new_folder(spark, "insert_defaults"))
    rows = lambda *lines: spark.createDataFrame([(n,) for n in lines], "line int")
    stored = lambda: sorted(tuple(r) for r in spark.table("insert_test.lines").collect())

    insert_by_name(rows(1, 2), "insert_test.lines", key=["line"])
    assert stored() == [(1, "main", 2, None), (2, "main", 2, None)]
    for bad in (rows(3, 3), rows(4, None), rows(2, 5)):
        with pytest.raises(ValueError, match="primary key"):
            insert_by_name(bad, "insert_test.lines", key=["line"])
    assert len(stored()) == 2
    insert_by_name(rows(2), "insert_test.lines", overwrite=True, key=["line"])
    assert stored() == [(2, "main", 2, None)]
