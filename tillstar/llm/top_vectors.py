"""Exact top-k inner products over a bit-sliced index.

Vectors become integers.  The index keeps, for each attribute of a block of rows,
the upper bits of the value as bitmaps over the rows.  A query's scores for a
whole block are then sums of those bitmaps: adding works bit by bit, on 64 rows
and all queries at once.  The best rows are selected from the most significant
slice downward.  What the index leaves out bounds how far a score can be off;
rows that this leaves in doubt are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import cut

# Bits kept of each attribute, rows in a block of the index, queries answered together.
SLICES = 7
BLOCK_ROWS = 4096
QUERY_ROWS = 1024


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.coalesce(F.exists(vector, odd), F.lit(False))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Booleans over rows (last axis, a multiple of 64) as 64-bit words."""
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


class SlicedBlock:
    """Bitmaps of the upper bits of each attribute of some rows, smallest value first."""

    def __init__(self, values: np.ndarray, slices: int):
        self.rows, self.values = len(values), values
        self.low = values.min(axis=0)
        span = int((values.max(axis=0) - self.low).max())
        self.dropped = max(0, span.bit_length() - slices)
        upper = ((values - self.low) >> self.dropped).T
        padded = np.zeros((upper.shape[0], -(-self.rows // 64) * 64), dtype=np.int64)
        padded[:, : self.rows] = upper
        self.slices = [_bits((padded >> b & 1).astype(bool)) for b in range(min(slices, span.bit_length()))]
        self.there = _bits(np.arange(padded.shape[1]) < self.rows)
        self.top = (1 << len(self.slices)) - 1

    def scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Bit slices of each query's score for each row.

        Where a query's component is negative, the attribute counts down from its
        largest value, so that only non-negative numbers are ever added.
        """
        weight = np.abs(queries)
        flip = np.where(queries < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))[:, :, None]
        most = int(weight.sum(axis=1).max()) * self.top
        total = [np.zeros((len(queries), len(self.there)), dtype=np.uint64) for _ in range(most.bit_length() + 1)]
        for d in range(queries.shape[1]):
            for bit in range(int(weight[:, d].max()).bit_length()):
                on = np.where(weight[:, d] >> bit & 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))[:, None]
                self._add(total, bit, [(s[d] ^ flip[:, d]) & on for s in self.slices])
        return total

    @staticmethod
    def _add(total: list[np.ndarray], shift: int, number: list[np.ndarray]) -> None:
        carry = None
        for i in range(shift, len(total)):
            a, b = total[i], number[i - shift] if i - shift < len(number) else None
            if b is None:
                if carry is None or not carry.any():
                    return
                total[i], carry = a ^ carry, a & carry
            elif carry is None:
                total[i], carry = a ^ b, a & b
            else:
                half = a ^ b
                total[i], carry = half ^ carry, (a & b) | (half & carry)

    def _value(self, total: list[np.ndarray], query: int, rows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows), dtype=np.int64)
        for i, s in enumerate(total):
            out |= (s[query][rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << i
        return out

    def best(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query, rows that hold its ``k`` best exact scores (ties too), and those scores."""
        total = self.scores(queries)
        # An attribute can be up to 2^dropped - 1 more than its slices say, in either direction of the score.
        doubt = np.abs(queries).sum(axis=1) * ((1 << self.dropped) - 1) >> self.dropped
        for q in range(len(queries)):
            sure, open_rows, need = np.zeros_like(self.there), self.there.copy(), min(k, self.rows)
            for s in reversed(total):  # rows with this bit set beat all open rows without it
                ones = open_rows & s[q]
                n = int(np.bitwise_count(ones).sum())
                if n >= need:
                    open_rows = ones
                else:
                    sure |= ones
                    open_rows &= ~s[q]
                    need -= n
            boundary = np.flatnonzero(np.unpackbits(open_rows.view(np.uint8), bitorder="little"))[:1]
            least = int(self._value(total, q, boundary)[0]) - int(doubt[q]) - 1
            rows = np.flatnonzero(np.unpackbits(self._at_least(total, q, least).view(np.uint8), bitorder="little"))
            exact = self.values[rows] @ queries[q]
            if len(rows) > k:
                keep = exact >= np.partition(exact, len(exact) - k)[len(exact) - k]
                rows, exact = rows[keep], exact[keep]
            yield q, rows, exact

    def _at_least(self, total: list[np.ndarray], q: int, least: int) -> np.ndarray:
        """Rows whose sliced score is ``least`` or more."""
        if least <= 0:
            return self.there
        more, same = np.zeros_like(self.there), self.there.copy()
        for i in range(len(total) - 1, -1, -1):
            s = total[i][q]
            if least >> i & 1:
                same &= s
            else:
                more |= same & s
                same &= ~s
        return more | same


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, v in enumerate(column.to_pylist()):
        out[i, : len(v)] = v
    return out


def _answer(k: int):
    """Answer a group's queries over each block of rows that arrives with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                ids, rows = (np.frombuffer(batch.column(c)[r].as_py(), dtype=np.int64) for c in ("ids", "rows"))
                query_ids, queries = (np.frombuffer(batch.column(c)[r].as_py(), dtype=np.int64) for c in ("query_ids", "queries"))
                a, b = len(rows) // len(ids), len(queries) // len(query_ids)
                width = max(a, b, 1)
                rows = np.pad(rows.reshape(len(ids), a), ((0, 0), (0, width - a)))
                queries = np.pad(queries.reshape(len(query_ids), b), ((0, 0), (0, width - b)))
                found = {"query_id": [], "vec_id": [], "score": []}
                own = np.isin(ids, query_ids)
                for q, near, score in SlicedBlock(rows, SLICES).best(queries, k + 1 + _copies(ids[own])):
                    other = ids[near] != query_ids[q]
                    near, score = ids[near][other], score[other]
                    order = np.lexsort((near, -score))[:k]
                    found["query_id"].append(np.full(len(order), query_ids[q]))
                    found["vec_id"].append(near[order])
                    found["score"].append(score[order])
                yield pa.record_batch({c: np.concatenate(v) for c, v in found.items()})

    return run


def _copies(ids: np.ndarray) -> int:
    """How many more rows than one the most frequent id has."""
    return int(np.unique(ids, return_counts=True)[1].max()) - 1 if len(ids) else 0


def _blocks(size: int, ids: str, values: str):
    """Gather vectors into blocks: one row holds the ids and the matrix of up to ``size`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block(part: pa.Table) -> pa.RecordBatch:
            vectors = part.column("vector").combine_chunks()
            width = int(np.max(vectors.value_lengths().to_numpy(), initial=0))
            return pa.record_batch({
                ids: pa.array([part.column("vec_id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                values: pa.array([_matrix(vectors, width).tobytes()], pa.binary()),
            })

        count = 0
        for batch in batches:
            waiting.append(batch)
            count += batch.num_rows
            while count >= size:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, size))
                waiting, count = table.slice(size).to_batches(), count - size
        if count:
            yield block(pa.Table.from_batches(waiting))

    return run


def top_vectors(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for each query row.

    Reads ``vec_id`` and the column named by ``vector``; rows where ``queries``
    holds ask, all other rows answer.  Components count as ``floor(scale * x)``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  Rows with a null id, a null vector or a component
    that is null or not finite take no part.  A shorter vector counts as filled
    with zeros.  Equal rows count once; rows that share a query's id never answer
    it.  An empty table gives an empty result.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    ready = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    ready = cut(ready.distinct())
    asked = ready.where("asks").select("vec_id", "vector")
    asked = cut(asked.repartition(1 + asked.count() // QUERY_ROWS).mapInArrow(_blocks(QUERY_ROWS, "query_ids", "queries"), "query_ids binary, queries binary"))
    groups = asked.count()
    named = asked.withColumn("part", F.pmod(F.xxhash64("query_ids"), F.lit(max(1, groups))))
    index = ready.select("vec_id", "vector").mapInArrow(_blocks(BLOCK_ROWS, "ids", "rows"), "ids binary, rows binary")
    # Every block of rows meets every block of queries: a stated set of queries over all rows.
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1))))).withColumn("part", F.col("part").cast("long"))
    found = index.join(named, "part").repartition("ids").mapInArrow(_answer(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
