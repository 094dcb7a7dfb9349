"""Dense, repeatable surrogate keys without a single-partition window.

A global ``row_number()`` moves every row to one task, and
``monotonically_increasing_id()`` alone is neither dense nor repeatable.  This
operator numbers rows 1, 2, 3 … in a total order while every step stays
distributed:

1. range-partition the rows on the order columns and sort each partition, so
   partition ``p`` holds a contiguous run of the order;
2. tag each row with its partition and its position inside it, and store the
   result as a table, so both later passes see the same partitioning;
3. count rows per partition and turn the counts, one number per partition,
   into offsets;
4. add each row's offset to its position.

Rows that tie on every order column are indistinguishable, so any order among
them gives the same table; an extra tie-break column lets the range
partitioner split a run of identical rows over several tasks instead of
loading it onto one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizing import TASK_BYTES, sized_partitions
from tillstar.sources.storage import new_folder

_POS = "__pos"
_TIE = "__tie"
_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def dense_keys(
    df: DataFrame,
    key: str,
    order_by: list[str],
    start: int = 1,
    partitions: int | None = None,
    ties: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``key`` numbering rows ``start, start + 1, …`` in ascending ``order_by``.

    NULLs sort first and text compares by code point.  ``start`` lets an
    append continue from the current maximum plus one.  Pass ``ties=True``
    when whole rows can repeat.  The key column comes first in the result, then
    the columns to ``keep``, which are all of ``df`` unless given.
    """
    spark = df.sparkSession
    n = partitions or sized_partitions(df, TASK_BYTES)
    staged = df
    order = _order(order_by)
    if ties:
        staged = staged.withColumn(_TIE, F.monotonically_increasing_id())
        order = order + [F.col(_TIE)]
    ranged = (
        staged.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    kept = keep or df.columns
    ranged = ranged.select(*kept, _POS)
    # Stored by column, the sorted rows take a fraction of their size in a checkpoint.
    path = new_folder(spark, "numbered")
    ranged.write.parquet(path, compression="zstd")
    ranged = spark.read.schema(ranged.schema).parquet(path)

    part = F.shiftright(F.col(_POS), _LOW_BITS)
    rows = dict(ranged.groupBy(part.cast("int")).count().collect())
    before = accumulate((rows.get(p, 0) for p in range(max(rows, default=0))), initial=start)
    # A constant array instead of a join keeps the size of the result known to later joins.
    offsets = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    position = F.col(_POS) - F.shiftleft(part, _LOW_BITS)
    return ranged.select((offsets[part.cast("int")] + position).alias(key), *kept)
