"""Remove passages that repeat earlier text, word for word.

A window is a run of ``length`` words.  Each window is named by the smallest hash
among its short word groups, so equal windows share that name wherever they stand.
Neighbouring windows of one name form a span.  Names that occur once in all texts
cannot repeat and go first.  Of equal spans the earliest is kept, and its words are
sent to the shard of its name.

Each shard builds a compressed FM-index of its spans and streams them through it.
Backward search finds every window's place among the sorted texts; a window whose
place was reached before repeats earlier text.  The shard reports these windows for
each span, and the report is joined back to all places where the span stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.fm_index import FMIndex
from tillstar.llm.storage import cut
from tillstar.llm.words import sequence_hashes, span_hashes, split_words, text_slices

# Windows in one span (bits of a 64-bit number), and words in one FM-index.
SPAN_WINDOWS = 32
INDEX_WORDS = 1 << 20

# Bytes of each word's hash that are sent to a shard: different words share them once in 10^14 pairs.
HASH_BYTES = 6


def _smallest(hashes: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbouring values."""
    reach = 1
    while 2 * reach <= n:
        hashes, reach = np.minimum(hashes[:-reach], hashes[reach:]), 2 * reach
    return np.minimum(hashes[: len(hashes) - (n - reach)], hashes[n - reach :]) if n > reach else hashes


def spans(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, rows, starts in their row and numbers of windows of all spans in some texts."""
    group = max(1, length // 4)
    if len(hashes) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    groups = sequence_hashes(hashes, group)
    names = _smallest(groups, length - group + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(row[: len(names)] == row[length - 1 :])
    if not len(inside):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    names = names[inside]
    new = np.ones(len(inside), dtype=bool)
    # A window that starts with its smallest group ends its span, so that no span repeats a window of its own.
    new[1:] = (names[1:] != names[:-1]) | (np.diff(inside) != 1) | (groups[inside[:-1]] == names[:-1])
    begin = np.flatnonzero(new)
    new[np.arange(len(inside)) - begin[np.cumsum(new) - 1] & SPAN_WINDOWS - 1 == 0] = True
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(inside))
    at = inside[begin]
    return names[begin].view(np.int64), row[at], at - first[row[at]], count


def _names(length: int):
    """How often each span name occurs in a slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), lower=False)
            name, times = np.unique(spans(words.hashes, words.first, length)[0], return_counts=True)
            yield pa.record_batch([name, times.astype(np.int64)], names=["name", "times"])

    return run


def _spans(length: int):
    """All spans of each text, with a hash of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), lower=False)
            name, row, start, count = spans(words.hashes, words.first, length)
            at = words.first[row] + start
            said = span_hashes(words.hashes, at, at + count + length - 1)
            doc_id = batch.column("doc_id").take(pa.array(row))
            yield pa.record_batch([pa.array(name), pa.array(said.view(np.int64)), doc_id, pa.array(start), pa.array(count)], names=["name", "said", "doc_id", "start", "windows"])

    return run


def _read_spans(length: int):
    """The words of the spans that are asked for in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), lower=False)
            asked = batch.column("asked")
            row = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            fields = asked.flatten()
            at = words.first[row] + fields.field("start").to_numpy()
            end = at + fields.field("windows").to_numpy() + length - 1
            # Rows that share an id may hold other words there; these send nothing.
            there = np.flatnonzero(end <= words.first[row + 1])
            there = there[span_hashes(words.hashes, at[there], end[there]).view(np.int64) == fields.field("said").to_numpy()[there]]
            short = words.hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            data = [short[a:b].tobytes() for a, b in zip(at[there].tolist(), end[there].tolist())]
            sent = fields.take(pa.array(there))
            columns = [sent.field("name"), sent.field("said"), batch.column("doc_id").take(pa.array(row[there])), sent.field("start"), sent.field("windows"), pa.array(data, pa.binary())]
            yield pa.record_batch(columns, names=["name", "said", "doc_id", "start", "windows", "words"])

    return run


def repeated_windows(words: np.ndarray, counts: np.ndarray, length: int, earlier: list[FMIndex]) -> tuple[np.ndarray, FMIndex]:
    """Which windows of some spans stand in an earlier span, as bits for each span; also the spans' index."""
    lengths = counts + length - 1
    index = FMIndex(words, lengths, length)
    span = np.repeat(np.arange(len(counts)), counts)
    bit = np.arange(len(span)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(lengths) - lengths)[span] + bit
    repeats = np.ones(len(starts), dtype=bool)
    repeats[np.unique(index.find(words, starts, length), return_index=True)[1]] = False
    for other in earlier:
        repeats |= other.find(words, starts, length) >= 0
    return np.bitwise_or.reduceat(repeats.astype(np.int64) << bit, np.cumsum(counts) - counts), index


def _search(length: int, index_words: int):
    """Report the repeated windows of spans that arrive by name and then by place.

    An index ends where a name ends.  A name with more spans than fit gets several
    indexes, and its later spans are also looked up in the earlier ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, earlier = [], 0, []

        def report(part: pa.Table, earlier: list[FMIndex]):
            short = np.frombuffer(b"".join(part.column("words").to_pylist()), dtype=np.uint8).reshape(-1, HASH_BYTES)
            words = np.pad(short, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()
            bits, index = repeated_windows(words, part.column("windows").to_numpy(), length, earlier)
            out = part.drop_columns(["words", "windows"]).append_column("repeats", pa.array(bits))
            return out.combine_chunks().to_batches(), index

        for batch in batches:
            waiting.append(batch)
            size += batch.column("words").nbytes // HASH_BYTES
            if size < index_words:
                continue
            table = pa.Table.from_batches(waiting)
            name = table.column("name").to_numpy()
            last = int(np.flatnonzero(name == name[-1])[0])
            if last:  # all names but the last are complete
                done, index = report(table.slice(0, last), earlier)
                yield from done
                waiting, earlier = table.slice(last).to_batches(), []
                size = sum(b.column("words").nbytes // HASH_BYTES for b in waiting)
            if size >= index_words:
                done, index = report(pa.Table.from_batches(waiting), earlier)
                yield from done
                waiting, size, earlier = [], 0, [*earlier, index]
        if waiting:
            yield from report(pa.Table.from_batches(waiting), earlier)[0]

    return run


def _without(length: int):
    """Each text without the words that repeated windows cover, one space between the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), lower=False)
            found = batch.column("found")
            row = np.repeat(np.arange(batch.num_rows), np.nan_to_num(found.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            fields = found.flatten()
            bits = fields.field("repeats").to_numpy()[:, None] >> np.arange(SPAN_WINDOWS) & 1
            span, bit = np.nonzero(bits)
            at = (words.first[row] + fields.field("start").to_numpy())[span] + bit
            at = at[at + length <= words.first[row[span] + 1]]
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)

            n_kept = np.diff(np.searchsorted(keep, words.first))
            leads = np.zeros(len(keep), dtype=bool)
            leads[(np.cumsum(n_kept) - n_kept)[n_kept > 0]] = True
            # Every word but a text's first has a separator before it, which becomes the space.
            begin = words.starts[keep] - ~leads
            edge = np.zeros(len(words.data) + 1, dtype=np.int8)
            edge[begin] += 1
            edge[words.ends[keep]] -= 1
            data = words.data.copy()
            data[begin[~leads]] = 0x20
            size = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(size, np.repeat(np.arange(batch.num_rows), n_kept), words.ends[keep] - begin)
            offsets = np.concatenate([[0], np.cumsum(size)])
            data = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
            text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
            n_words = np.diff(words.first)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words), pa.array(n_words - n_kept), text], names=["doc_id", "n_words", "n_removed", "text"])

    return run


def without_repeats(docs: DataFrame, length: int = 20, index_words: int = INDEX_WORDS) -> DataFrame:
    """Texts without the passages of ``length`` words or more that stand earlier in the corpus.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed`` and the
    remaining ``text``, its words joined by one space.  Words are runs of anything but
    ASCII white space and compare exactly.  A word goes if some window of ``length``
    words that covers it also starts earlier: in a document with a smaller ``doc_id``,
    or earlier in the same one.  Windows are judged on the texts as given.

    A null text has no words and becomes empty.  Rows without a ``doc_id`` have no place
    in the order and keep all their words.  Rows that share a ``doc_id`` count as one
    document given several times, and should hold the same text: they do not repeat each other.  An empty table gives
    an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    often = texts.mapInArrow(_names(length), "name long, times long").groupBy("name").agg(F.sum("times").alias("times"))
    # Stored first, so that Spark can deal a very common name's spans to several tasks in the join.
    often = cut(often.where("times > 1").select("name"))
    columns = f"name long, said long, doc_id {kind}, start long, windows long"
    stands = texts.mapInArrow(_spans(length), columns).join(often, "name", "left_semi")
    stands = cut(stands)

    earliest = stands.groupBy("name", "said", "windows").agg(F.min(F.struct("doc_id", "start")).alias("at"))
    asked = earliest.groupBy("at.doc_id").agg(F.collect_list(F.struct("name", "said", "at.start", "windows")).alias("asked"))
    sent = texts.join(asked, "doc_id").mapInArrow(_read_spans(length), f"{columns}, words binary")
    shards = sent.repartition("name").dropDuplicates(["name", "said"]).sortWithinPartitions("name", "doc_id", "start")
    report = shards.mapInArrow(_search(length, index_words), f"name long, said long, doc_id {kind}, start long, repeats long")
    report = report.select("name", "said", F.struct("doc_id", "start").alias("at"), "repeats")

    # A span that stands here for the first time loses what its shard reports; its copies lose everything.
    every = F.expr("shiftleft(1L, int(windows)) - 1")
    lost = F.when(F.struct("doc_id", "start") == F.col("at"), F.col("repeats")).otherwise(every)
    found = stands.join(report, ["name", "said"]).withColumn("repeats", lost).where("repeats <> 0")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "repeats")).alias("found"))
    whole = docs.select("doc_id", "text").where("doc_id IS NULL").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    return texts.join(found, "doc_id", "left").unionByName(whole).mapInArrow(_without(length), f"doc_id {kind}, n_words long, n_removed long, text string")
