"""Words and shingles of whole text columns, computed on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  All of these are single bytes
in UTF-8, so words are found on the raw bytes of a column without decoding it.
Words are named by 64-bit hashes; two different words share one with a chance
of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


class Words(NamedTuple):
    """Words of several texts: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mark_edges(data: np.ndarray) -> np.ndarray:
    """Where a lower-cased word can also be cut: between ASCII letters and ASCII marks or digits.

    There is no cut after an apostrophe, which may belong to the letters behind it.
    """
    letter, mark = (data >= 0x61) & (data <= 0x7A), data < 0x61
    mark |= (data > 0x7A) & (data < 0x80)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:] & (data[:-1] != 0x27))
    return edge


def split_words(column: pa.Array, separators: np.ndarray = _SPACE, lower: bool = True, marks: bool = False) -> Words:
    """Find and hash the words of every row, with A-Z lower-cased unless told otherwise.

    With ``marks``, words are also cut at ``mark_edges``.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    edge = mark_edges(data) if marks else np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.ones(len(data), dtype=bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words (empty if there are fewer)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for j in range(1, n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + count])
    return out


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each row's sorted distinct ``n``-word shingles; a shorter text is one shingle."""
    runs = sequence_hashes(words.hashes, n)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            found = np.sort(runs[a : b - n + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif b > a:
            sets.append(sequence_hashes(words.hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for the words from each start to its end, whatever their number."""
    up, down = _powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
