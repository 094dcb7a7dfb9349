"""Aggregate the sales fact over attributes of its dimensions.

The fact is first summed by the surrogate keys the requested attributes need
(map-side partial aggregation collapses repeated keys before any shuffle),
then the few resulting rows are joined to their dimensions and summed again
by the attributes.  The fact itself is never widened by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.bands import age_group
from tillstar.plans.star import Warehouse

# Which dimension, and so which fact key, each report attribute comes from.
_CUSTOMER = ("customers", "customer_key")
_PRODUCT = ("products", "product_key")
_DATE = ("dates", "date_key")
ATTRIBUTE_SOURCE = {
    "customer_id": _CUSTOMER,
    "gender": _CUSTOMER,
    "age": _CUSTOMER,
    "age_group": _CUSTOMER,
    "product_category": _PRODUCT,
    "full_date": _DATE,
    "day": _DATE,
    "month": _DATE,
    "year": _DATE,
    "day_name": _DATE,
    "month_name": _DATE,
}

# Fact measures: summed amount, summed units and the count of lines with a
# transaction id (not distinct, as the project counts transactions).
MEASURES = {
    "sales": lambda: F.sum("total_amount"),
    "units": lambda: F.sum(F.col("quantity").cast("bigint")),
    "transactions": lambda: F.count("transaction_id"),
}


def _attribute(name: str) -> Column:
    return age_group("age").alias("age_group") if name == "age_group" else F.col(name)


def star_totals(wh: Warehouse, by: list[str], fact: DataFrame | None = None) -> DataFrame:
    """``by`` plus ``sales``, ``units`` and ``transactions`` summed over the fact.

    ``fact`` may be a filtered fact (such as a dashboard slice); it defaults to
    the warehouse's.  Groups without fact rows do not appear.  ``sales`` and
    ``units`` are NULL when every contributing value is NULL.

    The fact is first summed by the keys those attributes need, so only one row
    per key meets the dimensions; Spark chooses how to join them by their size.
    """
    fact = wh.fact if fact is None else fact
    sources = sorted({ATTRIBUTE_SOURCE[a] for a in by})
    keys = [k for _, k in sources]
    dims = []
    for table, key in sources:
        needed = [a for a in by if ATTRIBUTE_SOURCE[a][0] == table]
        raw = sorted({"age" if a == "age_group" else a for a in needed})
        dims.append((key, getattr(wh, table).select(key, *raw)))
    partial = fact.groupBy(*keys).agg(*[m().alias(n) for n, m in MEASURES.items()])
    for key, dim in dims:
        partial = partial.join(dim, key)
    return partial.groupBy(*[_attribute(a) for a in by]).agg(
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        F.sum("transactions").cast("bigint").alias("transactions"),
    )
