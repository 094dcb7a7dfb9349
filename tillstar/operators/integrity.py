"""Integrity checks: each returns its offending rows, so empty means a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizing import joined_by_task
from tillstar.operators.skew import split_join


def duplicates(df: DataFrame, by: list[str], count_name: str = "row_count") -> DataFrame:
    """Values of ``by`` held by more than one row, with how many rows hold them.

    NULL is one group.  The count is a partial aggregation, so a hot value is
    combined on the map side before the shuffle.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in which any of ``keys`` is NULL."""
    return df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))


def orphans(fact: DataFrame, dim: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """Fact rows whose ``key`` matches no dimension key, NULL keys included.

    Written as an anti join, which Catalyst does not derive from the usual
    outer-join-and-filter idiom.
    """
    return split_join(fact, dim.select(key).distinct(), [key], "left_anti").select(*keep, key)


def key_violations(df: DataFrame, primary_key: list[str]) -> DataFrame:
    """Duplicate or NULL primary-key values, simple or composite.

    Returns the key columns, ``violation`` ('duplicate' or 'null') and
    ``row_count``, the rows holding that value.  A key with a NULL part is
    reported once, as 'null'.
    """
    counts = df.groupBy(*primary_key).agg(F.count(F.lit(1)).alias("row_count"))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in primary_key])
    flagged = counts.withColumn(
        "violation", F.when(has_null, F.lit("null")).when(F.col("row_count") > 1, F.lit("duplicate"))
    )
    return flagged.where(F.col("violation").isNotNull()).select(*primary_key, "violation", "row_count")


def merge_duplicates(
    dim: DataFrame, fact: DataFrame, key: str, natural_key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Merge members sharing a natural key into the lowest-keyed one.

    Returns the merged dimension (one member per natural key, NULL keys being
    one group) and the fact with ``key`` repointed to the survivor.  Fact rows
    and totals are unchanged.  The key map has one row per member and grows with
    the fact, so the two are joined in as many tasks as the fact needs.
    """
    survivors = dim.groupBy(*natural_key).agg(F.min(key).alias("__survivor"))
    same = reduce(lambda a, b: a & b, [dim[c].eqNullSafe(survivors[c]) for c in natural_key])
    key_map = dim.join(survivors, same).select(dim[key].alias(key), survivors["__survivor"])
    merged_dim = dim.join(key_map.where(F.col(key) == F.col("__survivor")).select(key), key, "left_semi")
    repointed = joined_by_task(fact, key_map, [key], "left").withColumn(
        key, F.coalesce(F.col("__survivor"), F.col(key))
    )
    return merged_dim.select(dim.columns), repointed.select(fact.columns)
