"""Which product categories are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.rows import all_present


def basket_sets(stg: DataFrame) -> DataFrame:
    """Each distinct set of categories bought in one transaction, with how many ``baskets`` hold it.

    There are few categories, so far fewer sets than transactions remain.
    """
    lines = stg.where(all_present() & F.col("transaction_id").isNotNull())
    baskets = lines.groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_category")).alias("categories"))
    return baskets.groupBy("categories").agg(F.count(F.lit(1)).alias("baskets"))


def category_basket_rules(stg: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered pair of categories that share a basket.

    A basket is the set of categories on the loadable lines of one transaction id.
    ``support`` is the share of all baskets that hold both, ``confidence`` the share of
    the baskets with ``category`` that also hold ``other_category``, and ``lift`` that
    share divided by the one among all baskets.
    """
    sets = basket_sets(stg)
    single = sets.select(F.explode("categories").alias("category"), "baskets")
    single = single.groupBy("category").agg(F.sum("baskets").alias("own"))
    pairs = sets.select("categories", "baskets", F.explode("categories").alias("category"))
    pairs = pairs.select("category", "baskets", F.explode("categories").alias("other_category")).where("category <> other_category")
    pairs = pairs.groupBy("category", "other_category").agg(F.sum("baskets").alias("baskets"))
    total = sets.agg(F.sum("baskets").cast("double").alias("total")).first().total
    other = single.select(F.col("category").alias("other_category"), F.col("own").alias("other_own"))
    confidence = F.col("baskets") / F.col("own")
    return pairs.join(single, "category").join(other, "other_category").select(
        "category",
        "other_category",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (F.col("baskets") * F.lit(total) / (F.col("own") * F.col("other_own"))).alias("lift"),
    )


# DuckDB statement of the rules by joining baskets with themselves.
CATEGORY_BASKET_RULES_SQL = """
WITH b AS (
  SELECT DISTINCT transaction_id, product_category FROM stg_sales
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
    AND product_category IS NOT NULL AND sale_date IS NOT NULL
), one AS (SELECT product_category, COUNT(*) AS n FROM b GROUP BY 1), t AS (SELECT COUNT(DISTINCT transaction_id) AS n FROM b)
SELECT x.product_category AS category, y.product_category AS other_category, COUNT(*) AS baskets,
  COUNT(*) / ANY_VALUE(t.n) AS support, COUNT(*) / ANY_VALUE(o.n) AS confidence,
  (COUNT(*) / ANY_VALUE(o.n)) / (ANY_VALUE(p.n) / ANY_VALUE(t.n)) AS lift
FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_category <> y.product_category
JOIN one o ON o.product_category = x.product_category JOIN one p ON p.product_category = y.product_category CROSS JOIN t
GROUP BY 1, 2
"""
