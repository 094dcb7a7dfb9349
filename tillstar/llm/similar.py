"""Exact similarity join of documents on word shingles, by PartEnum signatures.

Two shingle sets whose Jaccard similarity reaches a threshold differ in at most
``k`` shingles, and ``k`` follows from their sizes.  The shingle domain is dealt
into ``k + 1 + spare`` parts, so such sets agree on more than ``spare`` whole
parts.  Each set emits one signature per part that is not empty; sets with more
than ``spare`` empty parts emit those too.  Every pair above the threshold
therefore shares a signature.

Sets that share a signature are first compared by a small histogram of their
shingles, which can only understate how much they differ.  What is left is
gathered into candidate clusters, and each cluster is compared exactly on whole
shingle sets, in blocks of bounded size.  No table of pairs is ever made: tasks
return a spanning forest of the links they find.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.graph import components
from tillstar.llm.storage import cut
from tillstar.llm.words import mix, shingle_sets, split_words, text_slices

# Set sizes are dealt into bands; a band's upper end is about this many times its lower end.
BAND_RATIO = 1.4

# Shingles in one block of an exact comparison (8 bytes each); a task holds two blocks.
BLOCK_SHINGLES = 400_000

# Rows of shared signatures that one task compares by histogram, and how many
# sets may share a signature before the exact comparison takes them all.
SIGNATURE_ROWS = 100_000
WIDE_SIGNATURE = 20_000


def most_differences(a, b, percent: int):
    """How many elements sets of sizes ``a`` and ``b`` may differ in at that similarity."""
    return (a + b) * (100 - percent) // (100 + percent)


def _spare_parts(k: int, smallest: int) -> int:
    """Parts beyond ``k + 1``, so that few sets have more empty parts than these."""
    for spare in range(1, k + 64):
        parts = k + 1 + spare
        mean = parts * math.exp(-smallest / parts)
        if mean + 3.5 * math.sqrt(mean) <= spare:
            return spare
    return k + 64


class Bands:
    """Size bands and the number of parts and spare parts of each."""

    def __init__(self, percent: int):
        self.percent = percent
        self.low = [1]
        while self.low[-1] < 1 << 40:
            self.low.append(max(self.low[-1] + 1, int(self.low[-1] * BAND_RATIO)))
        self._edges = np.array(self.low)

    def of(self, size: int) -> list[int]:
        """The set's own band, and the next one if a similar larger set can lie there."""
        own = int(np.searchsorted(self._edges, size, side="right")) - 1
        return [own, own + 1] if size * 100 // self.percent >= self.low[own + 1] else [own]

    def parts(self, band: int) -> tuple[int, int]:
        """Number of parts and spare parts; no parts where only equal sets are similar."""
        largest = self.low[band + 1] - 1
        k = int(most_differences(largest, largest, self.percent))
        if k == 0:
            return 0, 0
        spare = _spare_parts(k, max(1, self.low[band] * self.percent // 100))
        return k + 1 + spare, spare


def signatures(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """All PartEnum signatures of one shingle set."""
    out = []
    for band in bands.of(len(shingles)):
        parts, spare = bands.parts(band)
        if not parts:
            continue
        part = (mix(shingles + np.uint64(band)) >> np.uint64(33)).astype(np.int64) % parts
        scrambled = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(scrambled[order], first)
        if parts - len(filled) > spare:
            whole = np.zeros(parts, dtype=np.uint64)
            whole[filled] = sums
            filled, sums = np.arange(parts), whole
        place = filled.astype(np.uint64) * np.uint64(1009) + np.uint64(band)
        out.append(mix(sums + mix(place)))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def histogram(shingles: np.ndarray) -> np.ndarray:
    """Shingles per class, with about 16 to a class and 32 classes at least."""
    classes = 1 << max(5, (len(shingles) // 16).bit_length())
    return np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (classes - 1), minlength=classes).astype(np.uint16)


def _set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit name for a shingle set."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mix(shingles)) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _profiles(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            sizes, nodes, counts = [], [], []
            for s in shingle_sets(split_words(batch.column("text")), n):
                node = _set_key(s) if len(s) else None
                sizes.append(len(s))
                nodes.append(node)
                counts.append(None if node is None or node in seen else histogram(s).tobytes())
                seen.add(node)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "node": pa.array(nodes, pa.int64()),
                "histogram": pa.array(counts, pa.binary()),
            })

    return run


def _emit_signatures(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in text_slices(batches):
            keys, found = [], []
            for s in shingle_sets(split_words(batch.column("text")), n):
                if len(s) and (key := _set_key(s)) not in seen:  # copies in this task say nothing new
                    seen.add(key)
                    found.append(signatures(s, bands))
                    keys.append(key)
            if keys:
                yield pa.record_batch({
                    "signature": np.concatenate(found).astype(np.int64),
                    "node": np.repeat(np.array(keys, dtype=np.int64), [len(x) for x in found]),
                })

    return run


def _shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows of signatures that several sets have.

    Rows stream through; between batches only one row per signature is held.
    """
    signature = node = np.zeros(0, dtype=np.int64)
    told = np.zeros(0, dtype=bool)
    waiting, size = [], 0

    def merge():
        nonlocal signature, node, told, waiting, size
        s = np.concatenate([signature, *(b.column(0).to_numpy() for b in waiting)])
        v = np.concatenate([node, *(b.column(1).to_numpy() for b in waiting)])
        old = np.zeros(len(s), dtype=bool)
        old[: len(told)] = told
        order = np.lexsort((~old, s)) if told.any() else np.argsort(s, kind="stable")
        s, v, old = s[order], v[order], old[order]
        first = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]])) if len(s) else np.zeros(0, dtype=np.int64)
        length = np.diff(np.append(first, len(s)))
        several = np.logical_or.reduceat(v != np.repeat(v[first], length), first) | old[first] if len(s) else told
        out = np.repeat(several, length) & ~old
        signature, node, told, waiting, size = s[first], v[first], several, [], 0
        return pa.record_batch({"signature": s[out], "node": v[out]})

    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size > max(1_000_000, len(signature)):
            yield merge()
    if waiting:
        yield merge()


def _forest(n: int, near) -> list[tuple[int, int]]:
    """Spanning forest of a similarity graph as (root, member); ``near(i, rest)`` tests one node."""
    left, links = np.arange(n), []
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            hit = near(queue.pop(), left)
            found, left = left[hit], left[~hit]
            queue += found.tolist()
            links += [(int(root), int(x)) for x in found]
    return links


def _groups(values: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each distinct value that several rows have."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    return (rows for rows in np.split(order, cuts) if len(rows) > 1)


def _edge_table(links: list[np.ndarray]) -> pa.Table:
    """Links as a table, without any whose ends earlier ones connect."""
    pairs = np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), dtype=np.int64)
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    new = np.zeros(len(pairs), dtype=bool)
    for i, (a, b) in enumerate(pairs.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[b] = a
            new[i] = True
    return pa.table({"a": pairs[new, 0], "b": pairs[new, 1]})


def _likely(percent: int):
    """Within each signature, link sets whose histograms allow the similarity."""

    def run(table: pa.Table) -> pa.Table:
        names, size = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
        counts = [np.frombuffer(h.as_py(), dtype=np.uint16).astype(np.int32) for h in table.column("histogram")]
        shared = table.column("signatures").combine_chunks()
        which = np.repeat(np.arange(len(names)), shared.value_lengths().to_numpy())
        links = []
        for rows in _groups(shared.flatten().to_numpy()):
            own = np.unique(which[rows])
            classes = min(len(counts[i]) for i in own)
            table_of = np.stack([counts[i].reshape(-1, classes).sum(axis=0) for i in own])
            sizes = size[own]

            def near(i, rest):
                apart = np.abs(table_of[rest] - table_of[i]).sum(axis=1)
                return apart <= most_differences(sizes[i], sizes[rest], percent)

            if found := _forest(len(own), near):
                links.append(names[own[np.array(found)]])
        return _edge_table(links)

    return run


def _sets_of(n: int):
    """Shingle sets of joined rows, where the text is the one that was asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(split_words(batch.column("text")), n)
            keep = [i for i, (s, k) in enumerate(zip(sets, batch.column("node").to_pylist())) if len(s) and _set_key(s) == k]
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.record_batch({
                "node": kept.column("node"),
                "cluster": kept.column("cluster"),
                "blocks": kept.column("blocks"),
                "shingles": pa.array([sets[i].tobytes() for i in keep], pa.binary()),
            })

    return run


def _verified(percent: int):
    """Exact links between the sets of two blocks of a cluster, or within whole clusters."""

    def run(table: pa.Table) -> pa.Table:
        names, first = np.unique(table.column("node").to_numpy(), return_index=True)
        column = table.column("shingles")
        sets = [np.frombuffer(column[int(i)].as_py(), dtype=np.uint64) for i in first]
        block = table.column("block").to_numpy()[first]
        links = []
        for own in _groups(table.column("cluster").to_numpy()[first]):
            found = _forest(len(own), _overlaps([sets[i] for i in own], block[own], percent))
            if found:
                links.append(names[own[np.array(found)]])
        return _edge_table(links)

    return run


def _overlaps(sets: list[np.ndarray], block: np.ndarray, percent: int):
    """A test of one set against many; sets of different blocks only, if there are two."""
    across = len(np.unique(block)) > 1
    size = np.array([len(s) for s in sets])
    start = np.concatenate([[0], np.cumsum(size)])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=np.int32)

    def near(i, rest):
        able = (size[rest] * 100 >= size[i] * percent) & (size[i] * 100 >= size[rest] * percent)
        if across:
            able &= block[rest] != block[i]
        out = np.zeros(len(rest), dtype=bool)
        chosen = rest[able]
        if len(chosen):
            own = ids[start[i] : start[i + 1]]
            marked[own] = 1
            length = size[chosen]
            ends = np.cumsum(length)
            at = np.arange(ends[-1]) + np.repeat(start[chosen] - (ends - length), length)
            common = np.add.reduceat(marked[ids[at]], ends - length)
            marked[own] = 0
            out[able] = 100 * common >= percent * (size[i] + length - common)
        return out

    return near


def _candidate_links(docs: DataFrame, profiles: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between sets that share a signature and may be similar."""
    emitted = docs.select("text").mapInArrow(_emit_signatures(n, percent), "signature long, node long")
    shared = cut(emitted.repartition("signature").mapInArrow(_shared_signatures, "signature long, node long"))
    # Copies share hundreds of signatures.  Of those that the same sets share, one is enough; two sums
    # of hashes tell which sets those are.
    told = [F.sum(F.pmod(F.xxhash64("node", F.lit(i)), F.lit(1 << 31))).alias(f"told_{i}") for i in range(2)]
    load = shared.groupBy("signature").agg(F.count("*").alias("n"), F.min("node").alias("lowest"), *told)
    load = cut(load.groupBy("lowest", "n", "told_0", "told_1").agg(F.min("signature").alias("signature")).select("signature", "n", "lowest"))
    # A signature that very many sets share links them all to one of them; the exact comparison sorts them out.
    wide = shared.join(load.where(F.col("n") > WIDE_SIGNATURE), "signature").select(
        F.col("lowest").alias("a"), F.col("node").alias("b")
    )
    known = profiles.where("histogram is not null").dropDuplicates(["node"]).select("node", "n_shingles", "histogram")
    units = 1 + int(load.agg(F.sum("n")).first()[0] or 0) // SIGNATURE_ROWS
    # Signatures of one group of copies mostly have the same lowest set.  They are compared together, so
    # that the group is linked once and not once for each signature; a large group is dealt into shares.
    narrow_load = load.where(F.col("n") <= WIDE_SIGNATURE)
    shares = narrow_load.groupBy("lowest").agg(F.ceil(F.sum("n") / SIGNATURE_ROWS).alias("shares"))
    dealt = narrow_load.join(shares, "lowest").select(
        "signature", F.pmod(F.xxhash64("lowest", F.pmod("signature", "shares")), F.lit(units)).alias("unit")
    )
    # A set comes once to each unit, with all its signatures there: large sets have thousands, and large histograms.
    # Dealing rows by set alone serves both the grouping and the join with its histogram.
    owned = shared.join(dealt, "signature").repartition("node").groupBy("unit", "node")
    owned = owned.agg(F.collect_list("signature").alias("signatures"))
    narrow = owned.join(known, "node").groupBy("unit").applyInArrow(_likely(percent), "a long, b long")
    return narrow.union(wide)


def similar_sets(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``n``-word shingle sets have a Jaccard similarity of ``percent`` % or more.

    Reads columns ``doc_id`` and ``text``; any others are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest doc_id reachable over similar pairs, the
    document's own included), ``node`` (a hash of the shingle set; equal sets
    share it) and ``group`` (a hash that names the component).  A text with fewer than ``n`` words is one shingle; a null text or
    one without words has none, a null ``node``, and is linked with nothing.
    Repeated rows are kept and linked with each other.  A null doc_id never
    names a component that has another id.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    profiles = cut(docs.mapInArrow(_profiles(n), f"doc_id {kind}, n_shingles long, node long, histogram binary"))
    clusters = components(_candidate_links(docs, profiles, n, percent))
    members = profiles.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("lowest_id"), F.max("n_shingles").alias("n_shingles")
    )
    members = members.join(clusters.withColumnRenamed("component", "cluster"), "node")
    weight = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    members = members.join(weight, "cluster").withColumn("blocks", F.ceil(F.col("weight") / BLOCK_SHINGLES))
    members = cut(members.select("lowest_id", "node", "cluster", "blocks", "n_shingles"))
    units = 1 + int(members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES
    sets = docs.join(members, docs["doc_id"].eqNullSafe(members["lowest_id"])).select("text", "node", "cluster", "blocks")
    sets = sets.mapInArrow(_sets_of(n), "node long, cluster long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (
        sets.withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("unit", F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(units))))
        .select("node", "cluster", "shingles", "block", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = dealt.groupBy("unit", "low", "high").applyInArrow(_verified(percent), "a long, b long")
    groups = components(links)
    joined = members.join(groups, "node").select("node", "lowest_id", "component")
    named = joined.groupBy("component").agg(F.min("lowest_id").alias("linked_id"))
    linked = joined.join(named, "component").select("node", "linked_id", "component")
    own_ids = profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("own_id"))
    names = own_ids.join(linked, "node", "left").select(
        "node", F.coalesce("linked_id", "own_id").alias("set_id"), F.coalesce("component", "node").alias("group")
    )
    return profiles.join(names, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("component_id"), "node", "group"
    )


def _mark_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(split_words(batch.column("text")), n)
            nodes = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.record_batch([*batch.columns, nodes], names=[*batch.schema.names, "shingle_node"])

    return run


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each similar group, the one with the smallest doc_id.

    All columns stay.  Texts without words are similar to nothing, so they all
    stay; of rows that are repeated one stays.
    """
    found = similar_sets(docs, n, percent).where("node is not null")
    first = F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("id"), F.col("node").alias("node"))
    kept = found.groupBy("group").agg(F.min(first).alias("kept")).select(
        F.col("kept.node").alias("kept_node"), F.col("kept.id").alias("kept_id")
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    marked = docs.mapInArrow(_mark_sets(n), f"{fields}, shingle_node long").withColumn(
        "set_key", F.coalesce("shingle_node", F.xxhash64("doc_id"))  # texts without words must not meet in one task
    )
    joined = marked.join(kept, marked["set_key"] == kept["kept_node"], "left")
    stays = F.col("shingle_node").isNull() | (F.col("kept_node").isNotNull() & F.col("doc_id").eqNullSafe(F.col("kept_id")))
    again = F.row_number().over(Window.partitionBy("set_key").orderBy("doc_id"))
    rows = joined.where(stays).withColumn("again", again)
    return rows.where(F.col("shingle_node").isNull() | (F.col("again") == 1)).select(*docs.columns)
