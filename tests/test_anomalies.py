"""Outlier tests, iterated trimming and the anomaly score."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_matches
from tillstar import jobs
from tillstar.operators.outliers import iterative_trimming, zscore_outliers
from tillstar.plans import anomalies


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.sales_outliers, anomalies.SALES_OUTLIERS_SQL), (jobs.outliers_by_category, anomalies.OUTLIERS_BY_CATEGORY_SQL)],
    ids=["sales_outliers", "outliers_by_category"],
)
def test_matches_oracle(spark, sf_dir, duck, job, sql):
    assert_matches(job(spark, sf_dir), duck, sql)


def _amounts(spark, values):
    rows = [(i, None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, total_amount decimal(10,2)")


def test_smallest_outlier_set(spark):
    got = zscore_outliers(_amounts(spark, [10] * 10 + [1000])).collect()
    assert [float(r.total_amount) for r in got] == [1000.0]
    assert got[0].mean == pytest.approx(100.0) and got[0].stddev == pytest.approx(298.496, rel=1e-4)


def test_sample_not_population_deviation(spark):
    assert zscore_outliers(_amounts(spark, [10] * 9 + [200, 1000])).count() == 0


@pytest.mark.parametrize("values", [[5], [7, 7, 7], [None, None]])
def test_no_spread_no_outliers(spark, values):
    assert zscore_outliers(_amounts(spark, values)).count() == 0
    assert iterative_trimming(_amounts(spark, values), "id").count() == 0


def _brute_trim(values):
    alive = {i: v for i, v in enumerate(values) if v is not None}
    removed, r = {}, 0
    while len(alive) >= 2:
        r += 1
        xs = np.array(list(alive.values()), dtype=float)
        m, s = xs.mean(), xs.std(ddof=1)
        if s == 0:
            break
        out = [i for i, v in alive.items() if abs(v - m) > 3 * s]
        if not out:
            break
        for i in out:
            removed[i] = r
            del alive[i]
    return removed


def test_trimming_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.lognormal(3, 1, 3000), 2)) + [5000.0, 9000.0, None, 0.0, -40.0]
    got = {r.id: r.removal_round for r in iterative_trimming(_amounts(spark, values), "id").collect()}
    assert got == _brute_trim(values)
    assert max(got.values()) > 2


def test_trimming_on_the_fact_matches_brute_force(spark, small_dir):
    fact = jobs.warehouse(spark, small_dir).fact.select("sales_id", "total_amount").collect()
    ids = [r.sales_id for r in fact]
    want = {ids[i]: r for i, r in _brute_trim([None if r.total_amount is None else float(r.total_amount) for r in fact]).items()}
    got = {r.sales_id: r.removal_round for r in jobs.iterative_outlier_trimming(spark, small_dir).collect()}
    assert got == want


def test_every_line_is_scored_and_a_wild_line_stands_out(spark, small_dir):
    scores = jobs.transaction_anomaly_scores(spark, small_dir)
    staged = spark.read.parquet(f"{small_dir}/stg_sales.parquet")
    assert scores.count() == staged.count()
    # A made-up line priced a thousand times its category's norm.
    wild = staged.limit(1).selectExpr(
        "-1L AS transaction_id", "sale_date", "customer_id", "gender", "age", "'Books' AS product_category",
        "1 AS quantity", "CAST(99999.00 AS DECIMAL(10,2)) AS price_per_unit",
        "CAST(99999.00 AS DECIMAL(10,2)) AS total_amount",
    )
    scored = anomalies.transaction_anomaly_scores(staged.unionByName(wild))
    top = scored.orderBy(scored.price_z.desc()).first()
    assert top.transaction_id == -1 and top.is_anomaly


def test_trimming_rounds_match_brute_force(spark):
    rng = np.random.default_rng(11)
    values = list(np.round(rng.standard_t(2, 4000) * 50 + 500, 2)) + [None]
    got = {r.id: r.removal_round for r in iterative_trimming(_amounts(spark, values), "id").collect()}
    assert got == _brute_trim(values)
    assert len(got) > 10


def test_injected_entry_errors_are_found(spark, small_dir):
    from pyspark.sql import functions as F

    staged = spark.read.parquet(f"{small_dir}/stg_sales.parquet").where(
        "quantity > 0 AND price_per_unit > 0 AND total_amount = quantity * price_per_unit"
    )
    # Made-up entry errors: forty clean lines charged ten times their amount.
    victims = staged.orderBy("transaction_id", "product_category", "total_amount").limit(40)
    errors = victims.select(
        F.lit(-7).cast("bigint").alias("transaction_id"),
        *[c for c in staged.columns if c not in ("transaction_id", "total_amount")],
        (F.col("total_amount") * 10).cast("decimal(10,2)").alias("total_amount"),
    ).select(staged.columns)
    scored = anomalies.transaction_anomaly_scores(staged.unionByName(errors))
    caught = scored.where("transaction_id = -7 AND is_anomaly").count()
    false_alarms = scored.where("transaction_id <> -7 AND is_anomaly").count()
    assert caught == 40
    assert false_alarms <= 0.05 * staged.count()
