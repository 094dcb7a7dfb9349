"""Cleaned text and customer ids that are spellings of one customer."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches, rows_equal
from tests.fixtures import duck_for
from tillstar import jobs
from tillstar.operators.linked import linked_groups
from tillstar.plans import cleaning, spellings
from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.tables import read_staging


def staged(spark, rows):
    """Made-up staged lines from (transaction_id, customer_id, gender, product_category)."""
    df = spark.createDataFrame(rows, "transaction_id long, customer_id string, gender string, product_category string")
    rest = {"sale_date": "timestamp_ntz", "age": "int", "quantity": "int", "price_per_unit": "decimal(10,2)", "total_amount": "decimal(10,2)"}
    return df.withColumns({c: F.lit(None).cast(t) for c, t in rest.items()}).select(STAGING_COLUMNS)


def test_cleaning_matches_sql_and_keeps_its_own_result(spark, small_dir):
    clean = jobs.clean_staging(spark, small_dir)
    assert_matches(clean, duck_for(small_dir), cleaning.CLEAN_STAGING_SQL)
    ok, why = rows_equal(cleaning.clean_lines(clean).collect(), clean.collect())
    assert ok, why


def test_odd_text(spark):
    rows = [
        (1, " l1 　x ", "F", "Café"), (2, "\t", "mALE", "café"), (3, None, " other ", "CAFÉ"),
        (4, "ẛ̣", "", "café "), (5, "é", None, "ΣΑΣ"), (6, "x", "Female ", "σασ"),
    ]
    got = cleaning.clean_lines(staged(spark, rows)).orderBy("transaction_id").collect()
    assert [r.customer_id for r in got] == ["L1 X", None, None, "ẛ̣", "é", "X"]
    assert [r.gender for r in got] == ["Female", "Male", "other", None, None, "Female"]
    assert [r.product_category for r in got] == ["café"] * 4 + ["ΣΑΣ"] * 2


def one_slip(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_links_match_a_comparison_of_all_ids(spark):
    ids = ["L10", "l10", "L10 ", "L11", "L12", "L1", "L100", "X", "xL10", "M10", "L01", "", " ", "Él", "éL", None]
    rows = [(t, ids[(t * 7 + k * (t % 5 + 1)) % len(ids)], "F", "Books") for t in range(60) for k in range(3)] + [(None, "L13", "F", "Books")]
    fold = lambda i: i.lower().strip(" ")
    known = {r[1] for r in rows if r[1] is not None}
    group = {i: {i} for i in known}
    on = {(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None}
    for a, b in itertools.combinations(sorted(known), 2):
        x, y = fold(a), fold(b)
        together = any((t, a) in on and (t, b) in on for t in range(60))
        if x == y or together and (x.startswith(y) or y.startswith(x) or one_slip(x, y)):
            merged = group[a] | group[b]
            for i in merged:
                group[i] = merged
    count = {i: sum(r[1] == i for r in rows) for i in known}
    want = {i: (min(group[i], key=lambda j: (-count[j], j)), len(group[i])) for i in known}
    got = {r.customer_id: (r.main_id, r.spellings) for r in spellings.link_customer_ids(staged(spark, rows)).collect()}
    assert got == want


def test_merged_customers_keep_all_sales(spark, small_dir):
    wh, links = jobs.warehouse(spark, small_dir), spellings.link_customer_ids(read_staging(spark, small_dir)).cache()
    merged = spellings.with_main_ids(wh, links)
    total = lambda w: w.fact.agg(F.count("sales_id"), F.sum("total_amount")).first()
    assert total(merged) == total(wh)
    assert merged.customers.groupBy("customer_id", "gender", "age").count().where("count > 1").isEmpty()
    assert merged.fact.join(merged.customers, "customer_key", "left_anti").isEmpty()
    assert merged.customers.join(links.where("customer_id <> main_id"), "customer_id").isEmpty()


@pytest.mark.parametrize("links", [[], [(i, i + 1) for i in range(40)], [(9, i) for i in range(9)] + [(20, 21), (22, 21), (30, 30)]])
def test_linked_groups(spark, links):
    nodes = {n: n for pair in links for n in pair}
    for _ in nodes:
        for a, b in links:
            nodes[a] = nodes[b] = min(nodes[a], nodes[b])
    got = linked_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r.node: r.root for r in got} == nodes
