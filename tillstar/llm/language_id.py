"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of labelled
text.  A new text is parsed greedily into the longest phrases that occur in that
sample; the language that needs the fewest phrases, normalised by the size of its
sample, wins.

The automata are stored as dense tables in which a failed step already leads to
the start of the next phrase.  Tasks then follow many pieces of text in step, with
one table look-up for each byte and language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.words import text_bytes, text_slices

UNKNOWN = "und"

# Labelled text for each language: so many excerpts of distinct documents, so many characters each.
SAMPLE_TEXTS = 40
SAMPLE_CHARS = 800

# Texts are followed in pieces of this many bytes; a new piece starts a new phrase.
LANE = 256

_AGAIN = 1 << 30
_PAD = 0

# Letters count, bytes beyond ASCII too; digits, marks and white space are all one separator.
_CLASS = np.full(256, 1, dtype=np.uint8)
_CLASS[0x61:0x7B] = np.arange(2, 28)
_CLASS[0x41:0x5B] = np.arange(2, 28)
_CLASS[0x80:] = np.arange(28, 156)
CLASSES = 156


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = steps[at][symbol]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == to:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    return steps


class LanguageModel:
    """Parsing tables of several languages, over the symbols that their samples have."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        coded = [_CLASS[np.frombuffer(samples[x].encode(), dtype=np.uint8)] for x in self.languages]
        used = np.unique(np.concatenate([*coded, [1]])) if coded else np.array([1])
        self.symbols = len(used) + 2  # padding, the symbols seen, and any other
        self.code = np.full(CLASSES, self.symbols - 1, dtype=np.uint8)
        self.code[used] = np.arange(1, len(used) + 1)
        self.code = self.code[_CLASS]
        self.weight = np.array([math.log2(len(c) + 2) for c in coded])
        tables, self.roots, base = [], [], 0
        for c in coded:
            table = self._table(suffix_automaton(np.searchsorted(used, c) + 1), base)
            self.roots.append(base)
            tables.append(table)
            base += len(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, dtype=np.int32)

    def _table(self, steps: list[dict[int, int]], base: int) -> np.ndarray:
        restart = np.full(self.symbols, base | _AGAIN, dtype=np.int32)
        for symbol, to in steps[0].items():
            restart[symbol] = (to + base) | _AGAIN
        table = np.tile(restart, (len(steps), 1))
        table[:, _PAD] = np.arange(len(steps)) + base
        for state, out in enumerate(steps):
            for symbol, to in out.items():
                table[state, symbol] = to + base
        return table

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each row needs in each language."""
        size = np.diff(offsets)
        lanes = -(-size // LANE)
        first = np.cumsum(lanes) - lanes
        grid = np.zeros(int(lanes.sum()) * LANE, dtype=np.uint8)
        grid[np.arange(len(data)) + np.repeat(first * LANE - offsets[:-1], size)] = self.code[data]
        grid = np.ascontiguousarray(grid.reshape(-1, LANE).T).astype(np.int32)
        state = np.repeat(np.array(self.roots, dtype=np.int32)[:, None], grid.shape[1], axis=1)
        count = np.ones(state.shape, dtype=np.int32)
        for symbols in grid:
            step = self.table[state * self.symbols + symbols]
            count += step >> 30
            state = step & (_AGAIN - 1)
        total = np.concatenate([np.zeros((len(self.roots), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
        return (total[:, first + lanes] - total[:, first]).T


def sample_languages(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded sample of labelled text for each value of ``lang``.

    Takes excerpts of the ``texts`` distinct texts whose hashes are smallest, so
    that copies count once and every run picks the same ones.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = labelled.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= texts)
    start = F.pmod("hash", F.greatest(F.lit(1), F.length("text") - chars)).cast("int") + 1
    excerpts = (
        labelled.join(F.broadcast(chosen.drop("rank")), ["lang", "hash"])
        .groupBy("lang", "hash")
        .agg(F.min(F.substring("text", start, F.lit(chars))).alias("excerpt"))
    )
    found = excerpts.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("excerpt")), "\n").alias("sample"))
    return {r["lang"]: r["sample"] for r in found.collect()}


def identify_languages(docs: DataFrame, samples: Mapping[str, str]) -> DataFrame:
    """Predict each text's language from labelled samples.

    Reads ``text`` alone and keeps all columns of ``docs``; adds ``lang_pred``,
    ``lang_score`` (0 to 1: how many fewer phrases it needs than the next
    language) and ``lang_bits`` (bits for each byte under the winner's parse;
    null if none).  A null text or one without a letter is ``und`` with a score
    of 0, and so is everything if there are no samples.  Ties go to the language
    that sorts first.  Repeated rows are predicted alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(samples))
    added = ["lang_pred", "lang_score", "lang_bits", "has_letter"]
    docs = docs.drop(*added).withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.value.languages, UNKNOWN], dtype=object)
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & (len(languages) > 1)
            best, score, bits = np.full(len(known), -1), np.zeros(len(known)), np.full(len(known), np.nan)
            if known.any():
                cost = model.value.phrases(data, offsets) * model.value.weight
                order = np.sort(cost, axis=1)
                best = np.where(known, cost.argmin(axis=1), -1)
                if cost.shape[1] > 1:
                    score = np.where(known, 1 - order[:, 0] / np.maximum(order[:, 1], 1e-9), 0.0)
                else:
                    score = known.astype(np.float64)
                bits = np.where(known, order[:, 0] / np.maximum(np.diff(offsets), 1), np.nan)
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(languages[best], pa.string()), pa.array(score), pa.array(bits, from_pandas=True)],
                names=[*batch.schema.names[:-1], *added[:3]],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(run, f"{fields}, lang_pred string, lang_score double, lang_bits double")
