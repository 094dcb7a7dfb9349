"""Interpolated modified Kneser-Ney trigram model, counted on Spark and scored from mapped files.

Training texts are turned into sorted, locally summed word triples.  Spark deals
them out by the hash of the middle word, or of the whole triple where that word is
very frequent; each shard is merged and written as one sorted array of triple
hashes with their counts.  What the shards say about word pairs is dealt out again
and written alike, and what the pairs say about single words becomes the
vocabulary: sorted word hashes with token, context and continuation counts.
Scoring tasks map those files into memory and look their triples, pairs and words
up by binary search, so a worker holds only the pages that it touches, whatever the
size of the model.  From a store that workers do not mount, each fetches the shards
that it needs.

Words are 48-bit hashes.  Two words share one with a chance of about 1 in 10^14.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import cut
from tillstar.llm.words import Words, mix, split_words, text_slices
from tillstar.sources.storage import new_folder

BITS = 48
START = np.uint64(0)  # stands before BEGIN
END = np.uint64(1)
BEGIN = np.uint64(2)

# Tokens that a task sorts and sums at a time, and bytes of text behind each shard.
BLOCK_TOKENS = 1_500_000
SHARD_BYTES = 16_000_000

# A word that is followed more than once in so many bytes of text has its triples and pairs dealt over all shards.
FREQUENT_BYTES = 6000

# Triples, and then pairs, are shuffled in so many parts, one after the other.  Each part's shuffle
# files go before the next is counted, so that the disk never holds them all.
PASSES = 2

# What is known of a word or pair: its tokens, the distinct words before it, its sum
# as a context, and the distinct words that follow it with a count of one, two, more.
# Triples count by their tokens, pairs and words by the distinct words before them.
ENTRY = np.dtype([("tokens", "u8"), ("before", "u4"), ("context", "u8"), ("once", "u4"), ("twice", "u4"), ("more", "u4")])

OF_WORD, OF_CONTEXT = ENTRY.names[:2], ENTRY.names[2:]

# Counts share a 64-bit value with the hash they belong to; larger ones stand in a list of their own.
COUNT_LIMIT = (1 << 16) - 1


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's words and one end token, the token before each, and where rows start."""
    rows = len(words.first) - 1
    first = words.first + np.arange(rows + 1)
    out = np.full(first[-1], END, dtype=np.uint64)
    inside = np.ones(len(out), dtype=bool)
    inside[first[1:] - 1] = False
    out[inside] = np.maximum(words.hashes >> np.uint64(64 - BITS), np.uint64(3))
    before = np.empty_like(out)
    before[1:] = out[:-1]
    before[first[:-1]] = BEGIN
    return out, before, first[:-1]


def shard_of(word: np.ndarray, shards: int) -> np.ndarray:
    """Shards hold equal ranges of the hash of a word's hash, so that they fill evenly."""
    return ((mix(word) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """48-bit hash of a word pair, in the upper bits."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word) & np.uint64(~COUNT_LIMIT & (1 << 64) - 1)


def triple_key(earlier: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """48-bit hash of three words, in the upper bits."""
    return pair_key(pair_key(earlier, before), word)


def shard_of_key(word: np.ndarray, key: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """Keys stay with their ``word``, but those of ``frequent`` (sorted) words are dealt one by one."""
    if not len(frequent):
        return shard_of(word, shards)
    spread = frequent[np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)] == word
    return shard_of(np.where(spread, key, word), shards)


def words_before(before: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each of ``before``."""
    earlier = np.empty_like(before)
    earlier[1:] = before[:-1]
    earlier[first] = START
    return earlier


def _often_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are frequent first words in a slice of the texts, and how often."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        names, n = np.unique(tokens(words)[1], return_counts=True)
        often = n * FREQUENT_BYTES > len(words.data)
        yield pa.record_batch({"before": names[often].astype(np.int64), "n": n[often]})


def frequent_first_words(docs: DataFrame, size: int) -> np.ndarray:
    """First words seen more than once in ``FREQUENT_BYTES`` of ``size`` bytes, so a few thousand at most."""
    counts = docs.select("text").mapInArrow(_often_first, "before long, n long").groupBy("before").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * FREQUENT_BYTES > size).select("before").collect()
    return np.array(sorted(r.before for r in found), dtype=np.uint64)


def _summed(by: np.ndarray, names: list[np.ndarray], columns: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct rows of ``names`` in order of the hash ``by``, with the sums of the columns for each."""
    order = np.argsort(by)
    names = [x[order] for x in names]
    new = np.ones(len(by), dtype=bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in names], axis=0)
    first = np.flatnonzero(new)
    return [x[first] for x in names], [np.add.reduceat(c[order], first) if len(first) else c for c in columns]


def _summed_triples(earlier: np.ndarray, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct triples, with those of one middle word together."""
    by = mix(before) + (pair_key(earlier, word) >> np.uint64(64 - BITS))
    names, sums = _summed(by, [earlier, before, word], [count])
    return *names, *sums


def _summed_pairs(before: np.ndarray, word: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct pairs, with those of one first word together."""
    names, sums = _summed(mix(before) + word, [before, word], columns)
    return *names, sums


def _squeezed(values: np.ndarray) -> bytes:
    """Fixed-width values, compressed byte by byte of their width, after their length."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _read(part: bytes, dtype: np.dtype | str) -> np.ndarray:
    dtype, n = np.dtype(dtype), int.from_bytes(part[:8], "little")
    planes = pa.decompress(part[8:], n * dtype.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(dtype.itemsize, n).T).view(dtype).ravel()


def _joined(parts: list[bytes], dtype: np.dtype | str) -> np.ndarray:
    return np.concatenate([_read(x, dtype) for x in parts])


def _packed(values: np.ndarray) -> bytes:
    """Hashes as places in a list of the distinct ones, the most frequent first."""
    names, which, times = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    place = np.empty(len(order), dtype="<u4")
    place[order] = np.arange(len(order))
    listed = _squeezed(names[order].astype("<u8"))
    return len(listed).to_bytes(8, "little") + listed + _squeezed(place[which])


def _unpacked(parts: list[bytes]) -> np.ndarray:
    out = []
    for part in parts:
        end = 8 + int.from_bytes(part[:8], "little")
        out.append(_read(part[8:end], "<u8")[_read(part[end:], "<u4")])
    return np.concatenate(out)


def _dealt(shard: np.ndarray, shards: int) -> list[np.ndarray]:
    """The rows of each shard."""
    shard = shard.astype(np.min_scalar_type(shards))  # short numbers sort faster
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    return [order[a:b] for a, b in zip(ends, ends[1:])]


def _count_triples(shards: int, often: np.ndarray, turn: int):
    """Sum the triples of every ``PASSES``-th shard, from ``turn`` on."""

    def flush(waiting: list) -> Iterator[pa.RecordBatch]:
        words = [np.concatenate(x) for x in zip(*waiting)]
        earlier, before, word, count = _summed_triples(*words, np.ones(len(words[0]), dtype=np.uint64))
        for s, rows in enumerate(_dealt(shard_of_key(before, triple_key(earlier, before, word), often, shards), shards)):
            if len(rows):
                yield pa.record_batch({
                    "shard": pa.array([s], pa.int32()),
                    "earlier": pa.array([_packed(earlier[rows])], pa.binary()),
                    "before": pa.array([_packed(before[rows])], pa.binary()),
                    "word": pa.array([_packed(word[rows])], pa.binary()),
                    "n": pa.array([_squeezed(count[rows].astype("<u4"))], pa.binary()),
                })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in text_slices(batches):
            word, before, first = tokens(split_words(batch.column("text")))
            earlier = words_before(before, first)
            own = shard_of_key(before, triple_key(earlier, before, word), often, shards) % np.uint64(PASSES) == turn
            waiting.append((earlier[own], before[own], word[own]))
            size += int(own.sum())
            if size >= BLOCK_TOKENS:
                yield from flush(waiting)
                waiting, size = [], 0
        if size:
            yield from flush(waiting)

    return run


def plain_path(uri: str) -> str | None:
    """The path of a folder that every worker mounts; None for any other store."""
    parsed = urlparse(uri)
    return parsed.path if parsed.scheme in ("", "file") else None


def _write(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array under its final name at once, so that a task run twice leaves one whole file."""
    path = plain_path(folder)
    store, base = (pa.fs.LocalFileSystem(), path) if path else pa.fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    part = f"{base}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(values.tobytes())
    store.move(part, f"{base}/{name}")


def _by_word(word: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words in order, and the sums of the columns for each."""
    order = np.argsort(word, kind="stable")
    word = word[order]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else np.zeros(0, np.int64)
    return word[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns)


def _write_counts(folder: str, name: str, key: np.ndarray, count: np.ndarray) -> None:
    """Write keys in order with their counts, and the large counts once more in full."""
    order = np.argsort(key)
    key, count = key[order], count[order]
    _write(folder, name, key | np.minimum(count, np.uint64(COUNT_LIMIT)))
    large = count >= COUNT_LIMIT
    _write(folder, f"large-{name}", np.concatenate([key[large], count[large]]))


def _follower_counts(count: np.ndarray) -> list[np.ndarray]:
    """What each follower adds to its context: its count, and whether that is one, two or more."""
    return [count, *(x.astype(np.uint64) for x in (count == 1, count == 2, count > 2))]


def _counts_of_counts(count: np.ndarray) -> list[int]:
    return [int((count == i).sum()) for i in (1, 2, 3, 4)]


# Pairs on their way to their shard: as the end of triples, and as the context of triples.
PAIR_COLUMNS = ("before", "word", *(f"n_{f}" for f in OF_WORD), "context_before", "context_word", *(f"n_{f}" for f in OF_CONTEXT))


def _store_triples(folder: str, shards: int, often: np.ndarray):
    """Merge one shard's triples, write them, and pass on what they say about pairs."""

    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        count = _joined(table.column("n").to_pylist(), "<u4").astype(np.uint64)
        earlier, before, word, count = _summed_triples(*(_unpacked(table.column(c).to_pylist()) for c in ("earlier", "before", "word")), count)
        _write_counts(folder, f"triples-{shard}", triple_key(earlier, before, word), count)
        out: dict[str, list[bytes]] = {}
        for start, fields, (a, b, sums) in (
            ("", OF_WORD, _summed_pairs(before, word, [count, np.ones_like(count)])),
            ("context_", OF_CONTEXT, _summed_pairs(earlier, before, _follower_counts(count))),
        ):
            dealt = _dealt(shard_of_key(a, pair_key(a, b), often, shards), shards)
            out |= {f"{start}before": [_packed(a[r]) for r in dealt], f"{start}word": [_packed(b[r]) for r in dealt]}
            out |= {f"n_{f}": [_squeezed(x[r].astype(ENTRY[f])) for r in dealt] for f, x in zip(fields, sums)}
        return pa.table({
            "shard": pa.array(range(shards), pa.int32()),
            **{c: pa.array(out[c], pa.binary()) for c in PAIR_COLUMNS},
            "counts": pa.array([_counts_of_counts(count) if s == 0 else [0] * 4 for s in range(shards)], pa.list_(pa.int64())),
        })

    return run


def _store_pairs(folder: str, shards: int):
    """Merge one shard's pairs, write them, and pass on what they say about single words."""

    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        names, parts = [], []
        for start, fields in (("", OF_WORD), ("context_", OF_CONTEXT)):
            a, b = (_unpacked(table.column(f"{start}{c}").to_pylist()) for c in ("before", "word"))
            columns = [_joined(table.column(f"n_{f}").to_pylist(), ENTRY[f]).astype(np.uint64) for f in fields]
            a, b, columns = _summed_pairs(a, b, columns)
            entries = np.zeros(len(a), dtype=ENTRY)
            for f, x in zip(fields, columns):
                entries[f] = x
            names.append((a, b))
            parts.append(entries)
        both = np.concatenate(parts)
        before, word, columns = _summed_pairs(*(np.concatenate(x) for x in zip(*names)), [both[f] for f in ENTRY.names])
        entries = np.zeros(len(before), dtype=ENTRY)
        for f, x in zip(ENTRY.names, columns):
            entries[f] = x

        # Most pairs share what is known of them with many others: each different entry is written once.
        told = np.zeros(len(entries), dtype=np.uint64)
        for f in ENTRY.names[1:]:
            told = pair_key(told, entries[f].astype(np.uint64)) + entries[f]
        _, at, which, times = np.unique(told, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        place = np.empty(len(order), dtype=np.uint64)
        place[order] = np.arange(1, len(order) + 1)
        _write_counts(folder, f"pairs-{shard}", pair_key(before, word), place[which])
        _write(folder, f"pair_entries-{shard}", entries[at[order]])

        ends = entries["before"] > 0
        before, word, entries = before[ends], word[ends], entries[ends]
        count = entries["before"].astype(np.uint64)
        w, n, kinds = _by_word(word, entries["tokens"], np.ones(len(word), dtype=np.uint64))
        c, *sums = _by_word(before, *_follower_counts(count))
        values = np.zeros(len(w) + len(c), dtype=ENTRY)
        values["tokens"][: len(w)], values["before"][: len(w)] = n, kinds
        for f, x in zip(OF_CONTEXT, sums):
            values[f][len(w) :] = x
        names = np.concatenate([w, c])
        rows = _dealt(shard_of(names, shards), shards)
        of_counts = [*map(int, np.sum(table.column("counts").to_pylist(), axis=0)), *_counts_of_counts(count)]
        return pa.table({
            "shard": pa.array(range(shards), pa.int32()),
            "words": pa.array([_packed(names[r]) for r in rows], pa.binary()),
            "entries": pa.array([_squeezed(values[r]) for r in rows], pa.binary()),
            "counts": pa.array([of_counts if s == 0 else [0] * 8 for s in range(shards)], pa.list_(pa.int64())),
        })

    return run


def _store_words(folder: str):
    """Merge one shard of the vocabulary, write it and return its totals."""

    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        names = _unpacked(table.column("words").to_pylist())
        parts = _joined(table.column("entries").to_pylist(), ENTRY)
        word, *columns = _by_word(names, *(parts[f].astype(np.uint64) for f in ENTRY.names))
        entries = np.zeros(len(word), dtype=ENTRY)
        for field, column in zip(ENTRY.names, columns):
            entries[field] = column
        _write(folder, f"words-{shard}", word)
        _write(folder, f"entries-{shard}", entries)
        longer = np.sum(table.column("counts").to_pylist(), axis=0)
        return pa.table({
            "tokens": pa.array([int(entries["tokens"].sum())], pa.int64()),
            "types": pa.array([int((entries["tokens"] > 0).sum())], pa.int64()),
            "pairs": pa.array([int(entries["before"].sum(dtype=np.uint64))], pa.int64()),
            "counts": pa.array([[*map(int, longer), *_counts_of_counts(entries["before"])]], pa.list_(pa.int64())),
        })

    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from counts of counts."""
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    raw = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), i - 0.05) for i, d in enumerate(raw[1:], 1))])


class Model(NamedTuple):
    """Where the arrays lie and the totals of the training texts."""

    folder: str
    shards: int
    tokens: int
    types: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    shared: float  # probability that discounts on single words leave to all words evenly
    frequent: np.ndarray  # words whose triples and pairs are dealt over all shards


def train(docs: DataFrame) -> Model:
    """Count all ``text`` of ``docs`` and store the model in the shared folder.

    A null text counts as empty: it still has its end token.  An empty table
    gives a model that spreads its probability evenly.
    """
    spark = docs.sparkSession
    size = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    shards = 1 + size // SHARD_BYTES
    frequent = frequent_first_words(docs, size) if shards > 1 else np.zeros(0, dtype=np.uint64)
    folder = new_folder(spark, "language_model")
    alone = lambda rows: rows.repartitionById(shards, F.col("shard")).groupBy("shard")  # one shard to a task
    pair_rows = f"shard int, {', '.join(f'{c} binary' for c in PAIR_COLUMNS)}, counts array<long>"
    word_rows = "shard int, words binary, entries binary, counts array<long>"
    turns = range(min(PASSES, shards))
    pairs = []
    for turn in turns:
        triples = docs.select("text").mapInArrow(
            _count_triples(shards, frequent, turn), "shard int, earlier binary, before binary, word binary, n binary"
        )
        pairs.append(cut(alone(triples).applyInArrow(_store_triples(folder, shards, frequent), pair_rows)))
    pairs = reduce(DataFrame.union, pairs)
    words = []
    for turn in turns:
        own = pairs.where(F.col("shard") % PASSES == turn)
        words.append(cut(alone(own).applyInArrow(_store_pairs(folder, shards), word_rows)))
    words = reduce(DataFrame.union, words)
    totals = alone(words).applyInArrow(_store_words(folder), "tokens long, types long, pairs long, counts array<long>")
    sums = cut(totals).agg(
        *(F.sum(c) for c in ("tokens", "types", "pairs")), *(F.sum(F.col("counts")[i]) for i in range(12))
    ).first()
    sums = [int(x or 0) for x in sums]
    of_triples, of_pairs, of_words = sums[3:7], sums[7:11], sums[11:]
    d = discounts(*of_words)
    freed = d[1] * of_words[0] + d[2] * of_words[1] + d[3] * (sums[1] - of_words[0] - of_words[1])
    shared = freed / sums[2] if sums[2] else 1.0
    return Model(folder, shards, *sums[:3], discounts(*of_triples), discounts(*of_pairs), d, shared, frequent)


def _fetched(folder: str, name: str) -> str:
    """This machine's copy of one file of a model, under the model's own name; fetched on first use."""
    path = os.path.join(tempfile.gettempdir(), os.path.basename(folder), name)
    if not os.path.exists(path):
        store, base = pa.fs.FileSystem.from_uri(folder)
        if store.get_file_info(f"{base}/{name}").type == pa.fs.FileType.File:
            os.makedirs(os.path.dirname(path), exist_ok=True)
            part = f"{path}.{uuid.uuid4().hex}"
            pa.fs.copy_files(f"{base}/{name}", part, source_filesystem=store, destination_filesystem=pa.fs.LocalFileSystem())
            os.replace(part, path)
    return path


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    base = plain_path(folder)
    path = f"{base}/{name}" if base else _fetched(folder, name)
    dtype = ENTRY if kind == "entry" else np.dtype("<u8")
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, dtype=dtype)
    return np.memmap(path, dtype=dtype, mode="r")


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(sorted_values, wanted)
    return at, at < len(sorted_values)


def word_entries(model: Model, word: np.ndarray) -> np.ndarray:
    """Vocabulary entries of distinct words; zeros for a word never seen."""
    out = np.zeros(len(word), dtype=ENTRY)
    shard = shard_of(word, model.shards)
    for s in np.unique(shard):
        rows = np.flatnonzero(shard == s)
        names = _mapped(model.folder, f"words-{s}", "hash")
        at, there = _find(names, word[rows])
        there[there] = names[at[there]] == word[rows][there]
        out[rows[there]] = _mapped(model.folder, f"entries-{s}", "entry")[at[there]]
    return out


def _stored_counts(model: Model, kind: str, key: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """The count written with each key; 0 for a key never seen."""
    out = np.zeros(len(key), dtype=np.uint64)
    order = np.argsort(key)
    for s, rows in enumerate(_dealt(shard[order], model.shards)):
        if not len(rows):
            continue
        rows = order[rows]
        stored = _mapped(model.folder, f"{kind}-{s}", "hash")
        at, there = _find(stored, key[rows])
        found = stored[at[there]]
        same = (found & np.uint64(~COUNT_LIMIT & (1 << 64) - 1)) == key[rows][there]
        rows, n = rows[there][same], found[same] & np.uint64(COUNT_LIMIT)
        if (n == COUNT_LIMIT).any():
            names, counts = _mapped(model.folder, f"large-{kind}-{s}", "hash").reshape(2, -1)
            n[n == COUNT_LIMIT] = counts[np.searchsorted(names, key[rows[n == COUNT_LIMIT]])]
        out[rows] = n
    return out


def pair_entries(model: Model, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What is known of each pair, without its tokens; zeros for a pair never seen."""
    out = np.zeros(len(word), dtype=ENTRY)
    key = pair_key(before, word)
    shard = shard_of_key(before, key, model.frequent, model.shards)
    place = _stored_counts(model, "pairs", key, shard)
    seen = np.flatnonzero(place)
    for s, rows in enumerate(_dealt(shard[seen], model.shards)):
        if len(rows):
            out[seen[rows]] = _mapped(model.folder, f"pair_entries-{s}", "entry")[place[seen[rows]] - np.uint64(1)]
    return out


def _interpolated(count: np.ndarray, context: np.ndarray, d: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discounted share of each count in its context; what discounts free goes by the ``shorter`` context."""
    total = np.maximum(context["context"].astype(np.float64), 1)
    left = (d[1] * context["once"] + d[2] * context["twice"] + d[3] * context["more"]) / total
    left = np.where(context["context"] > 0, left, 1.0)
    return np.maximum(count - d[np.minimum(count, 3).astype(np.int64)], 0) / total + left * shorter


def probabilities(model: Model, before: np.ndarray, word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word after the two before it, and the word's training count.

    Rows start at ``first``.
    """
    names, which = np.unique(np.append(word, BEGIN), return_inverse=True)
    entries = word_entries(model, names)
    d = model.word_discounts
    kinds = entries["before"].astype(np.float64)
    kept = np.maximum(kinds - d[np.minimum(entries["before"], 3)], 0) / max(model.pairs, 1)
    single = kept + model.shared / (model.types + 1)
    own, ahead = which[:-1], np.roll(which, 1)[:-1]
    ahead[first] = which[-1]
    context = entries[ahead]

    # A word's context is the pair that ends before it.
    pairs = pair_entries(model, np.append(before, START), np.append(word, BEGIN))
    contexts = np.roll(pairs, 1)[:-1]
    contexts[first] = pairs[-1]
    double = _interpolated(pairs["before"][:-1], context, model.pair_discounts, single[own])

    key = triple_key(words_before(before, first), before, word)
    count = _stored_counts(model, "triples", key, shard_of_key(before, key, model.frequent, model.shards))
    return _interpolated(count, contexts, model.triple_discounts, double), entries["tokens"][own]


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text under the model, and under a unigram baseline.

    Reads ``doc_id`` and ``text``; returns for each row ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigrams with one added to each count) and ``score``.  A null
    or empty text has only its end token.  Repeated rows score alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            word, before, first = tokens(split_words(batch.column("text")))
            p, seen = probabilities(model, before, word, first)
            base = (seen + 1.0) / (model.tokens + model.types + 1.0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(np.append(first, len(word))), pa.int64()),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), first), pa.int64()),
                "train_tokens": pa.array(np.full(len(first), model.tokens), pa.int64()),
                "base_score": pa.array(np.add.reduceat(np.log10(base), first), pa.float64()),
                "score": pa.array(np.add.reduceat(np.log10(p), first), pa.float64()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
