"""Hand-made staging rows through the whole warehouse, with expected values.

The twelve rows are made up for the test.  They cover each age-band edge,
each date-range boundary, a customer whose age changes, an exact duplicate,
tied totals, and three rows that miss the fact (a NULL age, category, date).
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException

from tillstar.operators.profile import profile_columns
from tillstar.plans import dashboard, layout, quality, reports, star
from tillstar.sources.storage import new_folder
from tillstar.sources.tables import retype_column, stage_sales

CSV = """transaction_id,sale_date,customer_id,gender,age,product_category,quantity,price_per_unit,total_amount
1,2021-12-30,C01,Female,19,Books,1,10.00,10.00
2,2021-12-31,C02,Male,20,Games,2,10.00,20.00
3,2022-12-31,C03,Female,29,Books,3,10.00,30.00
4,2023-01-02,C03,Female,30,Tools,4,10.00,40.00
5,2023-04-14,C04,Male,39,Games,1,50.00,50.00
6,2023-12-30,C05,Female,40,Tools,2,30.00,60.00
7,2023-12-31,C06,Male,49,Books,1,70.00,70.00
8,2024-01-01,C07,Female,50,Tools,4,20.00,80.00
8,2024-01-01,C07,Female,50,Tools,4,20.00,80.00
9,2023-06-01,C08,Male,,Books,1,5.00,5.00
10,2023-06-02,C09,Male,33,,1,6.00,6.00
11,,C01,Female,19,Books,1,7.00,7.00
"""


def _csv(spark, text: str) -> str:
    folder = new_folder(spark, "golden_csv")
    path = folder.replace("file:", "")
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/staging.csv", "w") as fh:
        fh.write(text)
    return f"{folder}/staging.csv"


@pytest.fixture(scope="module")
def staged(spark):
    return stage_sales(spark, _csv(spark, CSV), "csv")


@pytest.fixture(scope="module")
def wh(spark, staged):
    return star.store_warehouse(star.build_star(staged), new_folder(spark, "golden_wh"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_table_sizes(wh):
    assert (wh.customers.count(), wh.products.count(), wh.dates.count(), wh.fact.count()) == (10, 4, 11, 9)
    assert wh.products.where("product_category IS NULL").count() == 1
    assert wh.dates.where("full_date IS NULL").select("date_key").first().date_key == 1


def test_checks(wh, staged):
    assert rows(quality.duplicate_customers(wh.customers)) == [("C03", 2)]
    for df in [
        quality.duplicate_products(wh.products),
        quality.duplicate_date_keys(wh.dates),
        quality.duplicate_full_dates(wh.dates),
        quality.null_foreign_keys(wh.fact),
        quality.orphan_customer_keys(wh),
        quality.fact_key_violations(wh.fact),
    ]:
        assert df.count() == 0
    missing = sorted((r.transaction_id, r.missing) for r in quality.unmatched_staging_rows(staged).collect())
    assert missing == [(9, "age"), (10, "product_category"), (11, "sale_date")]


def test_reports(wh):
    assert rows(reports.sales_by_category(wh)) == [("Tools", money(260)), ("Books", money(110)), ("Games", money(70))]
    assert [(r[0], r[2]) for r in rows(reports.sales_by_customer(wh))] == [
        ("C07", money(160)), ("C03", money(70)), ("C06", money(70)), ("C05", money(60)),
        ("C04", money(50)), ("C02", money(20)), ("C01", money(10)),
    ]
    assert [(m, y, s) for m, y, s in rows(reports.monthly_sales_trend(wh))] == [
        (12, 2021, money(30)), (12, 2022, money(30)), (1, 2023, money(40)),
        (4, 2023, money(50)), (12, 2023, money(130)), (1, 2024, money(160)),
    ]
    assert rows(reports.average_sale(wh)) == [(9, Decimal("48.888888"))]
    daily = rows(reports.daily_sales(wh))
    assert len(daily) == 8 and daily[-1] == (dt.date(2024, 1, 1), money(160), 8)
    assert rows(reports.top_customers(wh, 2)) == [("C07", money(160)), ("C03", money(70))]
    assert rows(reports.sales_by_gender(wh)) == [("Female", money(300)), ("Male", money(140))]
    assert rows(reports.sales_by_age_group(wh)) == [
        ("50+", money(160)), ("40-49", money(130)), ("30-39", money(90)), ("20-29", money(50)), ("Under 20", money(10)),
    ]
    assert rows(reports.category_sales_by_month(wh)) == [
        (1, "Tools", money(200)), (4, "Games", money(50)), (12, "Books", money(110)),
        (12, "Tools", money(60)), (12, "Games", money(20)),
    ]
    assert rows(reports.sales_by_weekday(wh)) == [
        ("Monday", money(200)), ("Saturday", money(90)), ("Friday", money(70)), ("Sunday", money(70)), ("Thursday", money(10)),
    ]
    assert rows(reports.sales_by_month_and_weekday(wh)) == [
        ("April", "Friday", money(50)), ("December", "Friday", money(20)), ("December", "Saturday", money(90)),
        ("December", "Sunday", money(70)), ("December", "Thursday", money(10)), ("January", "Monday", money(200)),
    ]


def test_dashboard(wh):
    assert rows(dashboard.kpi_cards(wh)) == [(22, 9, money(154), money(440))]
    sliced = dashboard.slice_sales(wh, months=[12], categories=["Books"], days=None)
    assert rows(dashboard.kpi_cards(sliced)) == [(5, 3, money("38.50"), money(110))]
    marks = {r.product_category: (r.is_highest, r.is_lowest) for r in dashboard.category_performance(wh).collect()}
    assert marks == {"Tools": (True, False), "Books": (False, False), "Games": (False, True)}
    shares = {r.gender: r.share for r in dashboard.gender_sales_share(wh).collect()}
    assert shares["Female"] == pytest.approx(300 / 440)


def test_date_ranges(spark, wh):
    stored = layout.store_partitioned_fact(layout.partitioned_fact(wh), new_folder(spark, "golden_ranges"))
    counts = dict(rows(stored.groupBy("partition_no").count()))
    assert counts == {1: 1, 2: 1, 3: 4, 4: 3}


def test_staging_profile(spark, staged):
    counts = {r.column_name: r.column_value_count for r in profile_columns(spark, {"stg_sales": staged}).collect()}
    assert counts == {
        "transaction_id": 12, "sale_date": 11, "customer_id": 12, "gender": 12, "age": 11,
        "product_category": 11, "quantity": 12, "price_per_unit": 12, "total_amount": 12,
    }


def test_empty_staging(spark):
    empty = stage_sales(spark, _csv(spark, CSV.splitlines()[0] + "\n"), "csv")
    wh = star.store_warehouse(star.build_star(empty), new_folder(spark, "empty_wh"))
    assert reports.sales_by_category(wh).count() == 0
    assert rows(reports.average_sale(wh)) == [(0, None)]
    assert rows(dashboard.kpi_cards(wh)) == [(None, 0, None, None)]
    assert {r.column_value_count for r in profile_columns(spark, wh.tables()).collect()} == {0}


def test_time_of_day_and_collation(spark):
    text = CSV.splitlines()[0] + "\n" + "\n".join(
        [
            "1,2023-05-01 09:00:00,C1,Female,30,Toys,1,1.00,1.00",
            "2,2023-05-01 18:30:00,C1,Female,30,toys ,1,1.00,1.00",
            "3,2023-05-02 10:00:00,C1,Female,30,TOYS,1,1.00,1.00",
            "4,2023-05-02 10:00:00,C1,Female,30, toys,1,1.00,1.00",
        ]
    )
    staged = stage_sales(spark, _csv(spark, text), "csv")
    assert star.dim_date(staged).count() == 2
    assert star.dim_product(staged).count() == 4
    loose = rows(star.dim_product_loose_collation(staged).select("category_norm", "spellings"))
    assert loose == [(" toys", 1), ("toys", 3)]


def test_retype_and_overflow(spark):
    ints = spark.createDataFrame([(7,)], "v int")
    assert rows(retype_column(ints, "v", "string")) == [("7",)]
    text = spark.createDataFrame([("C001",)], "v string")
    with pytest.raises(NumberFormatException):
        retype_column(text, "v", "int").collect()
    big = CSV.splitlines()[0] + "\n1,2023-05-01,C1,Female,30,Toys,1,100000000,1.00\n"
    with pytest.raises(ArithmeticException):
        stage_sales(spark, _csv(spark, big), "csv").collect()


def test_csv_columns_bind_by_name(spark, staged):
    lines = CSV.strip().splitlines()
    header = lines[0].split(",")
    order = list(reversed(range(len(header))))
    shuffled = "\n".join(",".join(line.split(",")[i] for i in order) for line in lines) + "\n"
    restaged = stage_sales(spark, _csv(spark, shuffled), "csv")
    assert restaged.columns == staged.columns
    assert sorted(rows(restaged), key=str) == sorted(rows(staged), key=str)
