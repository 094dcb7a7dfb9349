"""Pack tokenised documents into sequences of a fixed length, by bounded-space best fit.

Each task tokenises its documents and packs them as they come.  A fixed number of
sequences is open at a time, keyed by free space in a bitset: a piece goes where
it leaves least room, and when a new sequence is needed the fullest one closes.
What is still open when a task ends is packed once more, together with what the
other tasks left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import cut
from tillstar.llm.words import split_words, text_bytes, text_slices

OPEN_SEQUENCES = 512
LEFT_PER_TASK = 200_000
CACHED_WORDS = 600_000


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokens:
    """Token ids of whole texts, each distinct word encoded once.

    For a tokenizer that lower-cases, drops white space and never joins ASCII
    letters with marks, a text's ids are those of its words and marks in order.
    New words are encoded many at a time, with a mark between them that tells
    their ids apart.
    """

    BETWEEN = b"|"
    TOGETHER = 512

    def __init__(self, path: str, end_id: int):
        self.tokenizer, self.end_id = _tokenizer(path), end_id
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.between = self._ids([self.BETWEEN.decode()])[0][0]
        self._reset()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _reset(self) -> None:
        self.place: dict[int, int] = {}
        self.pool = np.array([self.end_id], dtype=np.uint32)
        self.lengths = np.array([1])

    def _add(self, names: list[int], words: list[bytes]) -> None:
        alone = [i for i, w in enumerate(words) if self.BETWEEN in w]
        apart = set(alone)
        together = [i for i in range(len(words)) if i not in apart] if alone else list(range(len(words)))
        joined = [together[i : i + self.TOGETHER] for i in range(0, len(together), self.TOGETHER)]
        mark = b" " + self.BETWEEN + b" "
        texts = [(mark.join(words[i] for i in part) + mark).decode() for part in joined]
        ids = np.fromiter((x for found in self._ids(texts) for x in found), dtype=np.uint32)
        ends = np.flatnonzero(ids == self.between)
        lengths = [np.diff(ends, prepend=-1) - 1]
        pool = [ids[ids != self.between]]
        for found in self._ids([words[i].decode() for i in alone]):
            lengths.append(np.array([len(found)]))
            pool.append(np.array(found, dtype=np.uint32))
        order = together + alone
        self.place.update(zip((names[i] for i in order), range(len(self.lengths), len(self.lengths) + len(order))))
        self.lengths = np.concatenate([self.lengths, *lengths])
        self.pool = np.concatenate([self.pool, *pool])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each followed by the end id, and where each row starts."""
        raw = text_bytes(column)[0].tobytes()
        special = any(t in raw for t in self.special)  # written out in a text; must stay whole, in its own case
        if special or len(self.place) > CACHED_WORDS:
            self._reset()
        words = split_words(column, lower=not special, marks=not special)
        names, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        names = names.tolist()
        new = [i for i, h in enumerate(names) if h not in self.place]
        if new:
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._add([names[i] for i in new], [data[a:b] for a, b in spans])
        place = np.array([self.place[h] for h in names], dtype=np.int64)
        lengths, pool = self.lengths, self.pool
        if special:
            self._reset()
        starts = np.cumsum(lengths) - lengths
        rows = len(words.first) - 1
        edge = words.first + np.arange(rows + 1)
        entry = np.zeros(edge[-1], dtype=np.int64)  # entry 0 is the end id
        inside = np.ones(len(entry), dtype=bool)
        inside[edge[1:] - 1] = False
        entry[inside] = place[which]
        n = lengths[entry]
        ends = np.cumsum(n)
        at = np.arange(ends[-1]) + np.repeat(starts[entry] - (ends - n), n)
        return pool[at], np.append(0, ends)[edge]


class OpenSequences:
    """A fixed number of open sequences, found by free space through one bitset."""

    def __init__(self, size: int, most: int, first_name: int):
        self.size, self.most, self.next = size, most, first_name
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.count = 0

    def _put(self, name: int, free: int) -> None:
        if free:
            self.by_free.setdefault(free, []).append(name)
            self.free |= 1 << free
            self.count += 1

    def _take(self, free: int) -> int:
        names = self.by_free[free]
        name = names.pop()
        if not names:
            self.free &= ~(1 << free)
        self.count -= 1
        return name

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and where in it the piece starts."""
        if fits := self.free >> length:
            free = length + (fits & -fits).bit_length() - 1
            name = self._take(free)
        else:
            if self.count >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            name, free = self.next, self.size
            self.next += 1
        self._put(name, free - length)
        return name, self.size - free

    def left(self) -> list[tuple[int, int]]:
        """Open sequences as (name, filled places)."""
        return [(name, self.size - free) for free, names in self.by_free.items() for name in names]


PIECE = "doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, left long"


def _pack(path: str, size: int, end_id: int, most: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokens(path, end_id)
        bins = OpenSequences(size, most, TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches):
            ids, edge = encoder.encode(batch.column("text"))
            edge = edge.tolist()
            rows = []
            for row, (a, b) in enumerate(zip(edge, edge[1:])):
                for piece, start in enumerate(range(a, b, size)):
                    part = ids[start : min(start + size, b)]
                    rows.append((row, piece, start - a, len(part), zlib.crc32(part.astype("<u4").tobytes()), *bins.place(len(part))))
            row, *columns = zip(*rows)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(columns[0], pa.int32())]
                + [pa.array(c, pa.int64()) for c in columns[1:]]
                + [pa.nulls(len(rows), pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "left"],
            )
        if left := bins.left():
            names, filled = zip(*left)
            empty = [pa.nulls(len(left), t) for t in (id_type, pa.int32(), pa.int64(), pa.int64(), pa.int64())]
            yield pa.record_batch(
                [*empty, pa.array(names, pa.int64()), pa.nulls(len(left), pa.int64()), pa.array(filled, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "left"],
            )

    return run


def _pack_left(size: int):
    """Pack sequences that tasks left open, the fullest first."""

    def run(table: pa.Table) -> pa.Table:
        names, filled = table.column("sequence_id").to_numpy(), table.column("left").to_numpy()
        bins = OpenSequences(size, len(names) + 1, 0)
        heads: dict[int, int] = {}
        into, base = [], []
        order = np.lexsort((names, -filled))
        for i in order.tolist():
            name, offset = bins.place(int(filled[i]))
            into.append(heads.setdefault(name, int(names[i])))
            base.append(offset)
        return pa.table({"sequence_id": names[order], "into": pa.array(into, pa.int64()), "base": pa.array(base, pa.int64())})

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    Reads ``doc_id`` and ``text``.  A document is its token ids and then
    ``end_id``; a null or empty text is ``end_id`` alone.  Only documents longer
    than a sequence are cut, into pieces of ``size`` tokens and a shorter last
    one.  Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  ``tokenizer`` is the path of a file that every worker has, for
    a tokenizer that treats white space as nothing but a word boundary.
    Repeated rows are packed each.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    packed = cut(docs.mapInArrow(_pack(os.fspath(tokenizer), size, end_id, open_sequences, id_type), PIECE.format(kind=kind)))
    left = packed.where("left is not null")
    tasks = 1 + left.count() // LEFT_PER_TASK
    moved = (
        left.select("sequence_id", "left", F.pmod(F.xxhash64("sequence_id"), F.lit(tasks)).alias("task"))
        .groupBy("task")
        .applyInArrow(_pack_left(size), "sequence_id long, into long, base long")
    )
    pieces = packed.where("left is null").drop("left").join(moved, "sequence_id", "left")
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"),
    )
