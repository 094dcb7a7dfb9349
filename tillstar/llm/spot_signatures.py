"""Document fingerprints from spot signatures.

Common words such as articles stand all over running text but rarely in menus or
lists.  Each is an anchor; with the next content words after it, it forms one
signature.  A document's fingerprint is the set of its signatures.  Fingerprints
are compared by Jaccard similarity, which the lengths of two sets already bound,
so that most pairs need no comparison at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.graph import components
from tillstar.llm.storage import cut
from tillstar.llm.words import Words, mix, sequence_hashes, split_words, text_slices

# Anchors: the most common articles, prepositions and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a an the is was are of to in and der die das ein eine ist und von zu den "
    "le la les un une est et de des du el los las una es y en que por"
).split()

# Content words in a signature.
CHAIN = 2

HEX = 10


def anchor_hashes(anchors: list[str]) -> np.ndarray:
    return np.sort(split_words(pa.array([" ".join(anchors)])).hashes)


def spot_signatures(words: Words, anchors: np.ndarray, chain: int = CHAIN) -> list[np.ndarray]:
    """Each row's sorted distinct signatures.

    A chain may not leave its text.  A text whose anchors start no chain is
    described by its runs of ``chain + 1`` words, or by all its words at once.
    """
    at = np.searchsorted(anchors, words.hashes)
    common = anchors[np.minimum(at, len(anchors) - 1)] == words.hashes
    content, places = np.flatnonzero(~common), np.flatnonzero(common)
    after = np.searchsorted(content, places)
    row = np.searchsorted(words.first, places, side="right")
    last = np.searchsorted(content, words.first[row])
    whole = after + chain <= last
    places, after, row = places[whole], after[whole], row[whole] - 1
    made = words.hashes[places]
    for j in range(chain):
        made = mix(made * np.uint64(0x9E3779B97F4A7C15) + words.hashes[content[after + j]])
    ends = np.searchsorted(row, np.arange(len(words.first)))
    sets = []
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        found = made[a:b]
        if not len(found):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            found = sequence_hashes(own, min(len(own), chain + 1)) if len(own) else own
        sets.append(np.unique(found >> np.uint64(64 - 4 * HEX)))
    return sets


def written(signatures: np.ndarray) -> str:
    """A fingerprint: its signatures in order, ten hexadecimal digits each."""
    return signatures.astype(">u8").tobytes().hex() if not len(signatures) else "".join(
        f"{s:010x}" for s in signatures.tolist()
    )


def read(fingerprint: str) -> np.ndarray:
    """The signatures of a written fingerprint."""
    raw = bytes.fromhex(fingerprint)
    out = np.zeros((len(raw) // 5, 8), dtype=np.uint8)
    out[:, 3:] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 5)
    return out.view(">u8").ravel().astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 where their lengths keep it below ``least``.

    Two empty fingerprints are alike, an empty one and another are not.
    """
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if short < least * long:
        return 0.0
    common = int(np.isin(a, b, assume_unique=True).sum()) if short else 0
    alike = common / (short + long - common)
    return alike if alike >= least else 0.0


def fingerprints(docs: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints, named by ``columns`` (text column: new column).

    All other columns stay.  ``near`` names further columns, each the likeness of
    two of the text columns.  A null, empty or blank text has an empty fingerprint.
    """
    near = near or {}
    docs = docs.drop(*columns.values(), *near)
    others = [f for f in docs.schema.fields if f.name not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = anchor_hashes(ANCHORS)
        for batch in text_slices(batches, next(iter(columns))):
            sets = {t: spot_signatures(split_words(batch.column(t)), anchors) for t in columns}
            made = [pa.array([written(s) for s in sets[t]], pa.string()) for t in columns]
            made += [pa.array([likeness(x, y) for x, y in zip(sets[a], sets[b])], pa.float64()) for a, b in near.values()]
            yield pa.record_batch([*(batch.column(f.name) for f in others), *made], names=[*(f.name for f in others), *columns.values(), *near])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    added = [*(f"`{c}` string" for c in columns.values()), *(f"`{c}` double" for c in near)]
    return docs.mapInArrow(run, ", ".join([*fields, *added]))


def compare(pairs: DataFrame, columns: dict[str, tuple[str, str]], least: float = 0.0) -> DataFrame:
    """Add the likeness of two fingerprint columns under each new name in ``columns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for a, b in columns.values():
                both = zip(pc.fill_null(batch.column(a), "").to_pylist(), pc.fill_null(batch.column(b), "").to_pylist())
                made.append(pa.array([likeness(read(x), read(y), least) for x, y in both], pa.float64()))
            yield pa.record_batch([*batch.columns, *made], names=[*batch.schema.names, *columns])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema.fields]
    return pairs.mapInArrow(run, ", ".join([*fields, *(f"`{c}` double" for c in columns)]))


def _length_parts(size: int, least: float) -> list[int]:
    """The partition of a set length, and the next one if a similar longer set can lie there.

    Partition ``p`` holds lengths from ``least ** -p``; lengths two partitions
    apart can't reach the similarity.
    """
    own = int(np.floor(np.log(size) / -np.log(least) + 1e-9))
    return [own, own + 1]


def _prefixes(least: float):
    """Signatures of which two similar sets must share one, for each length partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for fingerprint in batch.column("fingerprint").to_pylist():
                own = read(fingerprint)
                order = np.argsort(mix(own))
                first = own[order[: len(own) - int(np.ceil(least * len(own) - 1e-9)) + 1]]
                rows += [(fingerprint, part, int(s)) for part in _length_parts(len(own), least) for s in first]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.record_batch({
                "fingerprint": pa.array(columns[0], pa.string()),
                "part": pa.array(columns[1], pa.int32()),
                "signature": pa.array(columns[2], pa.int64()),
            })

    return run


def near_duplicates(marked: DataFrame, least: float = 0.8) -> DataFrame:
    """Group different fingerprints whose likeness is ``least`` or more.

    Reads ``fingerprint``; equal ones count once and empty ones take no part.
    Returns ``fingerprint`` and ``group`` (its smallest member) for each that has
    a partner.  Sets meet only within a length partition and on a shared
    signature of their prefixes.
    """
    distinct = marked.select("fingerprint").where("fingerprint <> ''").distinct()
    prefixes = cut(distinct.mapInArrow(_prefixes(least), "fingerprint string, part int, signature long"))
    other = prefixes.withColumnRenamed("fingerprint", "partner")
    pairs = prefixes.join(other, ["part", "signature"]).where("fingerprint < partner").select("fingerprint", "partner").distinct()
    alike = compare(pairs, {"alike": ("fingerprint", "partner")}, least).where(F.col("alike") > 0)
    found = components(alike.select(F.col("fingerprint").alias("a"), F.col("partner").alias("b")))
    return found.select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
