"""Joins with hot and missing keys give the same rows as a plain join."""

from __future__ import annotations

import pytest

from tillstar.operators.skew import split_join, split_join_null_safe


@pytest.fixture()
def big_dimensions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture()
def skewed(spark):
    # A made-up fact where key 1 holds a third of the rows and some keys are NULL.
    fact = spark.range(3000).selectExpr(
        "id AS line", "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 = 7 THEN NULL ELSE id % 200 END AS k"
    )
    dim = spark.range(0, 150).selectExpr("id AS k", "concat('m', id) AS name")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, skewed, big_dimensions, how):
    fact, dim = skewed
    got = split_join(fact, dim, ["k"], how)
    want = fact.join(dim, ["k"], how)
    assert sorted(map(tuple, got.select(want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_null_safe_split_join_matches_null_groups(spark, big_dimensions):
    lines = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("", 4)], "g string, v int")
    stats = spark.createDataFrame([("a", 10), (None, 20), ("", 30)], "g string, s int")
    got = sorted(tuple(r) for r in split_join_null_safe(lines, stats, ["g"]).select("v", "s").collect())
    assert got == [(1, 10), (2, 20), (3, 20), (4, 30)]
