"""Hard negatives by inner product, found through sorted coordinate lists.

For an anchor, its positives are the nearest rows of its own label; hard negatives
are the nearest rows of other labels whose score lies within a range set by a
positive's score.  Both are searches for all rows whose inner product with the
anchor reaches a threshold that rises while results come in.

Rows of a block are dealt into buckets of similar length, longest first.  A
threshold becomes, for each bucket, a least cosine: buckets too short to reach it
are skipped.  In the others each row's direction is held as one sorted list per
coordinate.  For the anchor's focus coordinates, its largest ones, the least cosine
bounds the values that a row can have there; only rows inside all these ranges are
scored, exactly and in whole numbers.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import cut
from tillstar.llm.top_vectors import usable

# Rows in a block and in a bucket of it, blocks in a share, anchors answered together, coordinates looked at.
BLOCK_ROWS = 2048
BUCKET_ROWS = 1024
SHARE_BLOCKS = 4
ANCHOR_ROWS = 1024
FOCUS = 4

# A bucket's shortest row has at least this share of its longest row's length.
LENGTH_RATIO = 0.9

# Room for rounding in lengths and cosines, far above the error of 64-bit numbers.
SLACK = 1e-9


class Bucket:
    """Rows of similar length with a sorted list of directions for each coordinate."""

    def __init__(self, places: np.ndarray, values: np.ndarray, lengths: np.ndarray):
        self.places, self.values = places, values
        self.longest = float(lengths.max())
        self.unit = values / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, focus: np.ndarray, least: int) -> np.ndarray:
        """Rows that may score ``least`` or more, by place in the bucket."""
        if least <= 0:
            return np.arange(len(self.places))
        reach = length * self.longest
        if least > reach * (1 + SLACK):
            return np.zeros(0, dtype=np.int64)
        # A row's direction lies within this angle of the anchor's, so each of its
        # coordinates lies within it of the anchor's own coordinate.
        angle = np.arccos(min(1.0, least / reach * (1 - SLACK)))
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle)) - SLACK
        high = np.cos(np.maximum(0, own - angle)) + SLACK
        lists = self.sorted
        spans = [(int(lists[:, f].searchsorted(a)), int(lists[:, f].searchsorted(b, side="right"))) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        rows = self.order[slice(*spans[first]), focus[first]]
        for i, f in enumerate(focus):
            if i != first and len(rows):
                at = self.unit[rows, f]
                rows = rows[(at >= low[i]) & (at <= high[i])]
        return rows


class Block:
    """Some rows, dealt into buckets by length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        lengths = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.labels, self.buckets = ids, labels, []
        start = 0
        while start < len(order):
            near = np.searchsorted(-lengths[order], -lengths[order[start]] * LENGTH_RATIO, side="right")
            places = order[start : max(start + 1, min(int(near), start + BUCKET_ROWS))]
            self.buckets.append(Bucket(places, values[places], lengths[places]))
            start += len(places)

    def nearest(self, anchor: np.ndarray, fits: np.ndarray, k: int, ranges: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, the ``k`` best rows among those that fit (places, scores)."""
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in ranges]
        least = np.where(ranges[:, 0] > ranges[:, 1], ANY_SCORE[1], ranges[:, 0])
        for bucket in self.buckets:
            rows = bucket.candidates(anchor, length, focus, int(least.min()))
            rows = rows[fits[bucket.places[rows]]]
            if not len(rows):
                continue
            scores, places = bucket.values[rows] @ anchor, bucket.places[rows]
            for i, (low, high) in enumerate(ranges):
                inside = (scores >= least[i]) & (scores <= high)
                if not inside.any():
                    continue
                p, s = np.concatenate([found[i][0], places[inside]]), np.concatenate([found[i][1], scores[inside]])
                best = np.lexsort((self.ids[p], -s))[:k]
                found[i] = p[best], s[best]
                if len(best) == k:
                    least[i] = max(low, found[i][1][-1])
        return found


ANY_SCORE = (-(1 << 62), 1 << 62)


def _pack(values: np.ndarray) -> bytes:
    """A whole-number matrix in the smallest type that holds it."""
    wide = np.result_type(np.min_scalar_type(values.min(initial=0)), np.min_scalar_type(values.max(initial=0)))
    out = io.BytesIO()
    np.save(out, values.astype(wide if wide.kind in "iu" else np.int64), allow_pickle=False)
    return out.getvalue()


def _unpack(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False).astype(np.int64)


def _blocks(size: int, names: list[str]):
    """Gather up to ``size`` rows into one: a packed matrix for each column, short lists filled with 0."""

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks()
        if not pa.types.is_list(column.type):
            return column.to_numpy(zero_copy_only=False).astype(np.int64)
        counts = column.value_lengths().to_numpy()
        out = np.zeros((len(column), int(counts.max(initial=0))), dtype=np.int64)
        out[np.arange(out.shape[1]) < counts[:, None]] = column.flatten().to_numpy()
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting, count = [*waiting, batch], count + batch.num_rows
            while count >= size:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, size))
                waiting, count = table.slice(size).to_batches(), count - size
        if count:
            yield block(pa.Table.from_batches(waiting))

    def block(table: pa.Table) -> pa.RecordBatch:
        return pa.record_batch([pa.array([_pack(matrix(c))], pa.binary()) for c in table.columns], names=names)

    return run


def _answers(k: int, low: int, high: int):
    """Search each block of rows for the block of anchors that arrives with it.

    Anchors without positive scores look for positives, the others for negatives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                part = {c: _unpack(batch.column(c)[r].as_py()) for c in batch.schema.names}
                width = max(part["vectors"].shape[1], part["anchors"].shape[1], 1)
                wide = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                block, anchors = Block(part["ids"], part["labels"], wide(part["vectors"])), wide(part["anchors"])
                out = []
                for i, (anchor_id, label) in enumerate(zip(part["anchor_ids"], part["anchor_labels"])):
                    if "scores" in part:
                        targets = part["scores"][i, : part["found"][i]]
                        fits = block.labels != label
                        # 100 * score lies between low and high times the positive's score.
                        ranges = np.stack([-(-low * targets // 100), high * targets // 100], axis=1)
                    else:
                        targets = np.zeros(1, dtype=np.int64)
                        fits = (block.labels == label) & (block.ids != anchor_id)
                        ranges = np.array([ANY_SCORE])
                    for target, (places, scores) in zip(targets, block.nearest(anchors[i], fits, k, ranges)):
                        out.append((np.full(len(places), anchor_id), np.full(len(places), target), block.ids[places], scores))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.record_batch(columns, names=["anchor_id", "target", "vec_id", "score"])

    return run


def _search(index: DataFrame, shares: int, anchors: DataFrame, names: list[str], k: int, low: int = 0, high: int = 0) -> DataFrame:
    """The ``k`` best rows for each anchor and target score, over the whole index.

    Blocks of rows are dealt into shares and stay there; each share gets a copy of the
    anchors, in blocks.
    """
    asked = anchors.mapInArrow(_blocks(ANCHOR_ROWS, names), ", ".join(f"{n} binary" for n in names))
    copied = asked.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    met = index.join(copied, "share").drop("share")
    found = met.mapInArrow(_answers(k, low, high), "anchor_id long, target long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    vector: str = "embedding",
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    Reads ``vec_id``, ``label`` and the column named by ``vector``, whose components
    count as ``floor(scale * x)``.  Anchors are the rows where ``anchors`` holds; an
    anchor's positives are the ``positives`` other rows of its label with the largest
    inner products.  For each of them the result lists, by ``rank`` from 1, up to
    ``negatives`` rows of other labels with the largest inner products among those of
    ``low`` to ``high`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to the
    smaller ``vec_id``.

    Rows with a null id or label, a null vector or a component that is null or not
    finite take no part.  Of rows that share a ``vec_id``, the smallest by label and
    vector counts.  Shorter vectors count as filled with zeros.  A negative positive
    score has no hard negatives; an empty table gives an empty result.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    there = usable(vector) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    one = vectors.where(there).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    ready = cut(one.select("vec_id", "row.*"))

    blocks = 1 + ready.count() // BLOCK_ROWS
    shares = 1 + blocks // SHARE_BLOCKS
    index = ready.select("vec_id", "label", "vector").repartition(blocks)
    index = index.mapInArrow(_blocks(BLOCK_ROWS, ["ids", "labels", "vectors"]), "ids binary, labels binary, vectors binary")
    index = cut(index.withColumn("share", F.spark_partition_id() % shares))

    asks = ready.where("asks").select("vec_id", "label", "vector")
    names = ["anchor_ids", "anchor_labels", "anchors"]
    near = cut(_search(index, shares, asks, names, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    aimed = asks.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").withColumn("found", F.size("scores"))
    far = _search(index, shares, aimed, [*names, "scores", "found"], negatives, low, high)
    far = far.select("anchor_id", F.col("target").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
