"""Customer ids that are different spellings of one customer.

Ids that differ only in case and outer spaces are one customer.  So are ids on the same
transaction when one begins with the other or when a single character is wrong, missing
or too many: one customer rang up the basket, and the till misread the card once.

Similar ids are found by shared keys, never by comparing all ids of a transaction: two
texts that differ in one character agree once the right character is left out of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.rows import each_lower
from tillstar.operators.integrity import merge_duplicates
from tillstar.operators.linked import linked_groups
from tillstar.plans.star import Warehouse
from tillstar.schemas import CUSTOMER_ATTRIBUTES


def _folded(c: str = "customer_id"):
    return F.btrim(each_lower(c), F.lit(" "))


def similar_on_transaction(stg: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of folded ids on one transaction that one slip of the till explains."""
    seen = stg.where("customer_id IS NOT NULL AND transaction_id IS NOT NULL").select("transaction_id", _folded().alias("id")).distinct()
    several = seen.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("transaction_id")
    seen = seen.join(several, "transaction_id", "left_semi")
    places = F.sequence(F.lit(1), F.length("id") + 1)
    shorter = F.transform(places, lambda i: F.concat(F.expr("id").substr(F.lit(1), i - 1), F.expr("id").substr(i + 1, F.length("id"))))
    keyed = seen.select("transaction_id", "id", F.explode(F.array_distinct(shorter)).alias("key"))
    slips = _pairs(keyed, keyed).where(F.levenshtein("a", "b") == 1)
    starts = F.transform(places, lambda i: F.expr("id").substr(F.lit(1), i - 1))
    begins = seen.select("transaction_id", "id", F.explode(starts).alias("key"))
    longer = _pairs(seen.withColumn("key", F.col("id")), begins).where("a <> b")
    return slips.union(longer).distinct()


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    a = left.select("transaction_id", "key", F.col("id").alias("a"))
    return a.join(right.select("transaction_id", "key", F.col("id").alias("b")), ["transaction_id", "key"]).select("a", "b")


def link_customer_ids(stg: DataFrame) -> DataFrame:
    """Every customer id with its customer's ``main_id`` and how many ``spellings`` that has.

    The main id is the one with the most staged rows, ties going to the lowest by code
    point.  An id without links is its own main id.
    """
    ids = stg.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    ids = ids.withColumn("node", _folded())
    groups = linked_groups(similar_on_transaction(stg))
    placed = ids.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = placed.groupBy("root").agg(F.min(F.struct(-F.col("n"), "customer_id")).alias("main"), F.count(F.lit(1)).alias("spellings"))
    return placed.join(main, "root").select("customer_id", F.col("main.customer_id").alias("main_id"), "spellings")


def with_main_ids(wh: Warehouse, links: DataFrame) -> Warehouse:
    """The warehouse with main ids in place of all others; members that become equal are merged.

    The fact points to the merged members and keeps its rows and totals.
    """
    named = wh.customers.join(links.select("customer_id", "main_id"), "customer_id", "left")
    named = named.withColumn("customer_id", F.coalesce("main_id", "customer_id")).select(wh.customers.columns)
    customers, fact = merge_duplicates(named, wh.fact, "customer_key", CUSTOMER_ATTRIBUTES)
    return Warehouse(customers, wh.products, wh.dates, fact)
