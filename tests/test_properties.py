"""Properties of the key assignment and the star, over generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillstar.operators.keys import dense_keys
from tillstar.operators.star_agg import star_totals
from tillstar.plans import quality, star
from tillstar.schemas import STAGING_SCHEMA

texts = st.one_of(st.none(), st.sampled_from(["a", "B", "b ", "é", "é", "", "zz", " x"]))
small_ints = st.one_of(st.none(), st.integers(-3, 3))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(texts, small_ints), max_size=40), parts=st.integers(1, 6))
def test_keys_are_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame(values, "t string, i int")
    got = sorted(tuple(r) for r in dense_keys(df, "k", ["t", "i"], partitions=parts, ties=True).collect())
    assert [r[0] for r in got] == list(range(1, len(values) + 1))

    def order(v):
        t, i = v
        return (t is not None, (t or "").encode("utf-8"), i is not None, i or 0)

    assert [r[1:] for r in got] == sorted(values, key=order)


days = st.one_of(st.none(), st.dates(dt.date(2021, 1, 1), dt.date(2024, 12, 31)))
lines = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),
    days,
    st.one_of(st.none(), st.sampled_from(["C1", "C2", "c1", "GUEST"])),
    st.one_of(st.none(), st.sampled_from(["Female", "Male", "F"])),
    small_ints,
    st.one_of(st.none(), st.sampled_from(["Toys", "toys ", "Books"])),
    small_ints,
    st.one_of(st.none(), st.decimals(-50, 50, places=2)),
    st.one_of(st.none(), st.decimals(-500, 500, places=2)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(lines, max_size=30))
def test_star_keeps_loadable_lines_and_totals(spark, rows):
    data = [
        (t, None if d is None else dt.datetime.combine(d, dt.time(12)), c, g, a, p, q,
         None if u is None else Decimal(u), None if m is None else Decimal(m))
        for t, d, c, g, a, p, q, u, m in rows
    ]
    stg = spark.createDataFrame(data, STAGING_SCHEMA)
    wh = star.build_star(stg)
    loadable = [r for r in data if all(r[i] is not None for i in (1, 2, 3, 4, 5))]
    assert wh.fact.count() == len(loadable)
    assert sorted(r.sales_id for r in wh.fact.collect()) == list(range(1, len(loadable) + 1))
    whole = sum((r[8] for r in loadable if r[8] is not None), Decimal(0))
    for by in (["product_category"], ["customer_id", "gender"], ["year", "month"], ["age_group"]):
        parts = [r.sales for r in star_totals(wh, by).collect() if r.sales is not None]
        assert sum(parts, Decimal(0)) == whole
    merged = quality.merge_duplicate_customers(wh)
    assert merged.fact.count() == wh.fact.count()
    assert merged.customers.count() == merged.customers.select("customer_id").distinct().count()



def test_partition_sizing_follows_the_data(spark, sf_dir):
    from tillstar.operators.sizing import input_bytes, sized_partitions

    stg = spark.read.parquet(f"{sf_dir}/stg_sales.parquet")
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sized_partitions(stg) == floor
    size = input_bytes(stg)
    assert sized_partitions(stg, 2**12) == -(-size // 2**12) > 16 * floor
    joined = stg.join(stg.select("transaction_id"), "transaction_id").crossJoin(stg.select("age"))
    assert sized_partitions(joined, 2**12) <= 3 * sized_partitions(stg, 2**12)
