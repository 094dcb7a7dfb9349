"""Order rows so that neighbours are close in several columns at once."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of each column in the common order: 64 ranges.
BITS = 6


def with_interleaved_order(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add ``name``, a number whose bits come in turn from the columns' ranges.

    Each numeric column is cut into up to 64 ranges with about equally many rows, found
    from estimated quantiles.  A column with fewer distinct values spreads them over all
    64, so that it takes part in the highest bits too.  NULL counts as the first range.
    """
    share = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = [sorted(set(q)) for q in df.approxQuantile(columns, share, 0.002)]
    splits = [[float("-inf"), *q, float("inf")] for q in cuts]
    ranges = [f"__{c}_range" for c in columns]
    typed = df.withColumns({f"__{c}_value": F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in columns})
    placed = Bucketizer(splitsArray=splits, inputCols=[f"__{c}_value" for c in columns], outputCols=ranges).transform(typed)
    parts = []
    for i, (r, s) in enumerate(zip(ranges, splits)):
        spread = F.floor(F.col(r) * (1 << BITS) / (len(s) - 1)).cast("int")
        for bit in range(BITS):
            one = F.shiftright(spread, bit).bitwiseAND(F.lit(1))
            parts.append(F.shiftleft(one, bit * len(columns) + len(columns) - 1 - i))
    order = reduce(lambda a, b: a.bitwiseOR(b), parts)
    return placed.withColumn(name, order).select(*df.columns, name)
