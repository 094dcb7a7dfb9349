"""Outlier tests on an amount column: global, per group, and iterated.

Statistics are the mean and the sample standard deviation (divisor n − 1) of
the non-NULL values, outliers included.  A row is an outlier when it lies
strictly more than ``k`` deviations from the mean; NULL values never are, and
fewer than two values or zero spread give none.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import split_join_null_safe


def _stats(df: DataFrame, column: str, group: list[str]) -> DataFrame:
    x = F.col(column).cast("double")
    return (df.groupBy(*group) if group else df.groupBy()).agg(
        F.avg(x).alias("__mean"), F.stddev_samp(x).alias("__sd")
    )


def _far(column: str, k: float, mean=None, sd=None):
    x = F.col(column).cast("double")
    m = F.col("__mean") if mean is None else F.lit(mean)
    s = F.col("__sd") if sd is None else F.lit(sd)
    return F.col(column).isNotNull() & s.isNotNull() & (s > 0) & (F.abs(x - m) > F.lit(k) * s)


def zscore_outliers(df: DataFrame, column: str = "total_amount", k: float = 3.0) -> DataFrame:
    """Rows more than ``k`` sample deviations from the global mean, plus ``mean`` and ``stddev``.

    The statistics are one aggregated row, read as two scalars and applied as
    literals in a second pass; nothing is windowed over the whole table.
    """
    stats = _stats(df, column, []).first()
    mean, sd = stats["__mean"], stats["__sd"]
    if mean is None or not sd:
        flagged = df.where(F.lit(False))
    else:
        flagged = df.where(_far(column, k, mean, sd))
    return flagged.select(
        *df.columns, F.lit(mean).cast("double").alias("mean"), F.lit(sd).cast("double").alias("stddev")
    )


def grouped_zscore_outliers(
    df: DataFrame, group: list[str], column: str = "total_amount", k: float = 3.0
) -> DataFrame:
    """Rows more than ``k`` sample deviations from their own group's mean.

    Per-group statistics are a partial aggregation (no group is ever gathered
    into one task), joined back by a broadcast when their checked size allows
    and otherwise by a join that splits off hot groups.
    """
    stats = _stats(df, column, group)
    flagged = split_join_null_safe(df, stats, group).where(_far(column, k))
    return flagged.select(*df.columns, F.col("__mean").alias("mean"), F.col("__sd").alias("stddev"))


def _cents(column: str):
    return (F.col(column) * 100).cast("bigint")


def _keep_bounds(n: int, s1: int, s2: int, k: float) -> tuple[int, int] | None:
    """The smallest and largest cent value within ``k`` sample deviations.

    ``x`` is kept when (n − 1)(n·x − s1)² ≤ k²·n·(n·s2 − s1²), an integer test
    with no rounding; a NULL result means fewer than two values or no spread.
    """
    if n < 2:
        return None
    spread = n * s2 - s1 * s1
    if spread <= 0:
        return None
    k2 = Fraction(k).limit_denominator(10**6) ** 2
    rhs = k2 * n * spread

    def kept(x: int) -> bool:
        return (n - 1) * (n * x - s1) ** 2 <= rhs

    mean = s1 / n
    half = math.sqrt(float(rhs) / (n - 1)) / n
    lo, hi = math.floor(mean - half) - 2, math.ceil(mean + half) + 2
    while not kept(lo + 1) and lo + 1 < hi:
        lo += 1
    while kept(lo):
        lo -= 1
    while not kept(hi - 1) and hi - 1 > lo:
        hi -= 1
    while kept(hi):
        hi += 1
    return lo + 1, hi - 1


def trimming_rounds(df: DataFrame, column: str = "total_amount", k: float = 3.0) -> list[tuple[int, int]]:
    """The keep-intervals, in cents, of iterated outlier removal, one per removing round.

    The rows kept after each round are exactly those inside an interval, and
    the intervals are nested, so a round only sums a histogram of distinct
    amounts, stored once.  Three exact sums per round reach Spark's driver.
    """
    hist = (
        df.where(F.col(column).isNotNull())
        .groupBy(_cents(column).alias("__c"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .checkpoint(eager=True)
    )
    cents = F.col("__c").cast("decimal(12,0)")
    sums = [F.sum("__n"), F.sum(cents * F.col("__n")), F.sum((cents * cents).cast("decimal(24,0)") * F.col("__n").cast("decimal(14,0)"))]
    rounds: list[tuple[int, int]] = []
    rest, before = hist, None
    while True:
        n, s1, s2 = (int(x or 0) for x in rest.agg(*sums).first())
        if before is not None and n == before:
            return rounds[:-1]
        bounds = _keep_bounds(n, s1, s2, k)
        if bounds is None:
            return rounds
        low, high = bounds
        if rounds:
            low, high = max(low, rounds[-1][0]), min(high, rounds[-1][1])
        rounds.append((low, high))
        rest, before = hist.where(F.col("__c").between(low, high)), n


def removal_round(cents: str, rounds: list[tuple[int, int]]):
    """The first round whose interval excludes a cent value; NULL if none does.

    The intervals are nested, so membership is monotone in the round and a
    binary search over rounds needs only about log2(rounds) comparisons.
    """
    x = F.col(cents)

    def inside(r: int):
        lo, hi = rounds[r - 1]
        return (x >= F.lit(lo)) & (x <= F.lit(hi))

    def search(first: int, last: int):
        # The answer lies in first..last, where last + 1 means "never removed".
        if first == last:
            return F.lit(None) if first == len(rounds) + 1 else F.lit(first)
        mid = (first + last) // 2
        return F.when(inside(mid), search(mid + 1, last)).otherwise(search(first, mid))

    return search(1, len(rounds) + 1).cast("int")


def iterative_trimming(
    df: DataFrame, key: str, column: str = "total_amount", k: float = 3.0
) -> DataFrame:
    """``key``, the amount and ``removal_round`` for every row removed by iterated trimming."""
    rounds = trimming_rounds(df, column, k)
    cents = df.where(F.col(column).isNotNull()).select(key, column, _cents(column).alias("__cents"))
    scored = cents.select(key, column, removal_round("__cents", rounds).alias("removal_round"))
    return scored.where(F.col("removal_round").isNotNull())
