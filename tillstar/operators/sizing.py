"""How many partitions a range-partitioned layout or sort needs for its data."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Stored bytes behind one partition of a large sort.
SORT_BYTES = 512 * 2**20

# Stored bytes behind one task that holds its rows in memory to sort or group them.  A sale
# line takes about ten times as much there as in a compressed file.
TASK_BYTES = 8 * 2**20


def input_bytes(df: DataFrame) -> int:
    """Bytes of the stored tables that ``df`` reads, from file sizes; no job runs.

    Joins can make Catalyst's estimate for the result as large as the product of
    its inputs, so the inputs themselves are summed.  Rows that come from a
    checkpoint have no known size and count as none.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    known = [leaves.apply(i) for i in range(leaves.size())]
    return sum(int(leaf.stats().sizeInBytes()) for leaf in known if leaf.nodeName() != "LogicalRDD")


def sized_partitions(df: DataFrame, target_bytes: int = SORT_BYTES) -> int:
    """How many partitions keep each near ``target_bytes`` of ``df``'s input.

    Small inputs keep the usual parallelism of ``spark.sql.shuffle.partitions``.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-input_bytes(df) // max(target_bytes, 1)))


def grouped_by_task(df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` with rows that agree in ``by`` in one task, in as many tasks as its input needs.

    For groupings whose rows are mostly different: a task that groups them holds them all
    in memory, and combining them before the shuffle would save nothing.
    """
    return df.repartition(sized_partitions(df, TASK_BYTES), *by)


def joined_by_task(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``big.join(small, on, how)`` in as many tasks as ``big`` needs to sort its rows in memory.

    For joins of whole lines with a table that grows with them.  Spark plans the join alone
    while its usual tasks are enough or ``small`` fits into a broadcast.
    """
    n = sized_partitions(big, TASK_BYTES)
    usual = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n > usual and not _is_broadcast(small):
        big, small = big.repartition(n, *on), small.repartition(n, *on)
    return big.join(small, on, how)


def _is_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate for ``df`` is small enough to send it whole to every task."""
    plan = df._jdf.queryExecution()
    limit = plan.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    return int(plan.optimizedPlan().stats().sizeInBytes()) <= limit
