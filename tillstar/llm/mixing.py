"""Mix sources to target weights, by fitting each source's word budget to whole documents.

Each source's budget follows from its weight.  Whole passes over the source come
first; for what is left, documents are counted by exact length and a bounded
knapsack picks how many of each length fill the budget best.  Which documents of
a length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import cut

WORD = r"[^\x20\x09-\x0D]+"

# The knapsack runs over at most this many words; whole documents fill the budget down to it.
KNAPSACK_WORDS = 1 << 15

# Documents of one source and length are ranked in slots of about this many.
SLOT_ROWS = 20_000


def targets(totals: dict[str | None, int], weights: tuple[int, ...], most_repeats: int) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the weights in turn.  They share
    the words of all sources by weight; none gets more than ``most_repeats``
    times what it has, and what it can't use goes to the others by weight.
    """
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out = {s: 0.0 for s in order if not totals[s]}
    open_sources, left = [s for s in order if totals[s]], float(sum(totals.values()))
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] >= most_repeats * totals[s]]
        if not full:
            return out | {s: share * weight[s] for s in open_sources}
        for s in full:
            out[s] = float(most_repeats * totals[s])
            left -= out[s]
        open_sources = [s for s in open_sources if s not in full]
    return out


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come closest to ``budget``.

    Lengths are taken in proportion first, then one more of each while it fits;
    the last ``KNAPSACK_WORDS`` words at most are fitted exactly.
    """
    total = int((lengths * counts).sum())
    if budget >= total or not total:
        return counts.copy() if total else np.zeros_like(counts)
    taken = np.array([int(c) * budget // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((taken * lengths).sum())
    while left > KNAPSACK_WORDS:
        before = left
        for i in np.argsort((lengths * 2654435761) % 4294967291).tolist():
            if taken[i] < counts[i] and 0 < lengths[i] <= left and left > KNAPSACK_WORDS:
                taken[i] += 1
                left -= int(lengths[i])
        if left == before:  # all other documents are longer than what is left: take the shortest if that is closer than none
            others = np.flatnonzero((lengths > 0) & (taken < counts))
            shortest = others[np.argmin(lengths[others])]
            taken[shortest] += int(lengths[shortest] < 2 * left)
            return taken
    reach = int(min(left, KNAPSACK_WORDS)) * 2
    step = np.full(reach + 1, -1, dtype=np.int64)
    reached = np.zeros(reach + 1, dtype=bool)
    reached[0] = True
    items = []
    for i in np.flatnonzero((lengths > 0) & (lengths <= reach) & (taken < counts)).tolist():
        free, lot = min(int(counts[i] - taken[i]), reach // int(lengths[i])), 1
        while free > 0:
            lot = min(lot, free)
            size = lot * int(lengths[i])
            new = np.zeros(reach + 1, dtype=bool)
            new[size:] = reached[: reach + 1 - size]
            new &= ~reached
            step[new] = len(items)
            reached |= new
            items.append((i, lot, size))
            free, lot = free - lot, lot * 2
        if reached[reach // 2]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        i, lot, size = items[step[at]]
        taken[i] += lot
        at -= size
    return taken


def _plan_source(most_repeats: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")  # the choice must not depend on the order of arrival
        lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        passes = min(int(target // total), most_repeats) if total else 0
        budget = round(target - passes * total) if passes < most_repeats else 0
        return rows.assign(passes=passes, extra=fill_budget(lengths, counts, budget))

    return run


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 7, keys: tuple[str, ...] = ()
) -> DataFrame:
    """How often each document goes into a mix of sources with the given weights.

    Reads ``doc_id``, ``text`` and ``source``.  Returns one row per input row:
    ``doc_id``, the columns named in ``keys``, ``size`` (words; 0 for a null
    text), ``source_size``, ``target`` (words wanted of its source), ``copies``
    (0 to ``most_repeats``) and ``taken`` (words taken, repeats counted).  Null
    is a source of its own.  Only one total per source reaches Spark's driver.
    Repeated rows count as documents of their own.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = cut(docs.select("doc_id", *keys, "source", size.alias("size"), order.alias("order")))
    lengths = cut(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = {r[0]: int(r[1]) for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    wanted = [(s, totals[s], t) for s, t in targets(totals, weights, most_repeats).items()]
    wanted = spark.createDataFrame(wanted, "source string, source_size long, target double")
    plan = (
        lengths.join(wanted.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .select("source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(
            _plan_source(most_repeats),
            "source string, size long, n long, source_size long, target double, passes long, extra long",
        )
    )
    plan = cut(plan.withColumn("slots", F.ceil(F.col("n") / SLOT_ROWS)))
    return _choose(sized, plan, keys)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition &= left[c].eqNullSafe(right[c])
    return condition


def _choose(sized: DataFrame, plan: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Take each length's extra documents in hash order, ranked slot by slot."""
    named = plan.select(F.col("source").alias("of"), F.col("size").alias("length"), "source_size", "target", "passes", "extra", "slots")
    dealt = sized.join(named, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))).withColumn(
        "slot", F.pmod(F.shiftright("order", 20), "slots")
    )
    group = ["source", "size", "slot"]
    filled = dealt.groupBy(*group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id", *keys))
    ranked = dealt.withColumn("rank", rank)
    chosen = ranked.join(filled, _same(ranked, filled, group)).select(ranked["*"], "earlier")
    copies = F.col("passes") + (F.col("earlier") + F.col("rank") <= F.col("extra")).cast("long")
    return chosen.withColumn("copies", copies).select(
        "doc_id", *keys, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: ``docs`` with every column, each row as often as it is taken.

    Rows that are equal in every column are repeated alike.
    """
    marked = docs.withColumn("row_hash", F.xxhash64(*docs.columns))
    copies = mix_sources(marked, weights, most_repeats, seed, keys=("row_hash",)).where("copies > 0")
    copies = copies.groupBy("row_hash").agg(F.max("copies").cast("int").alias("row_copies"))
    mixed = marked.join(copies, "row_hash")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "row_copies"))).select(*docs.columns)
