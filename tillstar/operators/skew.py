"""Joins of a big table with a table that holds each key once.

Spark chooses between a broadcast and a shuffle by the smaller side's size, and
its adaptive execution splits a key that holds most of the rows over several
tasks.  NULL keys never match, so Spark filters them out before the shuffle of an
inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``big.join(small, on, how)``, where ``small`` holds each key at most once."""
    return big.join(small, on, how)


def _fill(column: str, data_type) -> Column:
    if isinstance(data_type, T.StringType):
        return F.coalesce(F.col(column), F.lit(""))
    return F.coalesce(F.col(column), F.lit(0).cast(data_type))


def split_join_null_safe(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``split_join`` where NULL keys match each other, as in a grouping.

    Each key becomes a never-NULL pair (is it NULL, its value or a filler),
    so NULL forms its own group and can still be split off when hot.  Key
    columns must be text or numbers.
    """
    types = {f.name: f.dataType for f in big.schema.fields}
    pairs = []
    for i, c in enumerate(on):
        pairs += [(f"__k{i}n", F.col(c).isNull()), (f"__k{i}v", _fill(c, types[c]))]
    names = [n for n, _ in pairs]
    left = big.select("*", *[e.alias(n) for n, e in pairs])
    right = small.select(*[e.alias(n) for n, e in pairs], *[c for c in small.columns if c not in on])
    return split_join(left, right, names, how).drop(*names)
