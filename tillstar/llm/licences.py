"""Find licence notices by templates with optional and replaceable wording.

A template is plain wording with two kinds of markup: ``[[ words ]]`` may be left
out, and ``{{n}}`` stands for up to ``n`` words of any kind, such as a name or a
year.  A bar separates alternative wordings.  Each wording is compiled into a small
automaton over words.  A place in a text is accepted only if all mandatory wording
is there, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.words import Words, split_words, text_slices

# Words are runs of ASCII letters and digits and of any characters beyond ASCII.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

# Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _gnu(name: str, version: str) -> str:
    """Notices of a GNU licence: the Free Software Foundation's own, and short ones."""
    start, end = "[[licensed]] [[redistribute it and or modify it]] under the", "[[of the license]] [[or at your option any later version]]"
    published = "[[as published by the free software foundation]]"
    return (
        f"{start} [[terms of the]] gnu {name} public license [[gpl]] [[lgpl]] [[agpl]] {published} [[either]] version {version} {end}"
        f" | {start} terms of version {version} of the gnu {name} public license {published}"
    )


def _creative_commons(code: str, *names: str) -> str:
    """Notices of a Creative Commons licence, by its short code or by its full name."""
    start = "licensed under [[a]] [[the]]"
    short = [f"{start} [[creative commons]] [[{name}]] cc {code} [[license]] 4 0" for name in names]
    full = [
        f"[[licensed]] [[distributed]] under [[a]] [[the]] [[terms of the]] creative commons {name} [[license]] [[cc {code}]] 4 0 [[international]] [[public]] [[license]]"
        for name in names
    ]
    return " | ".join([*short, *full])


# Customary notices of common licences, with their SPDX names as labels.
TEMPLATES = {
    "Apache-2.0": "licensed under the apache license [[version]] 2 0",
    "GPL-2.0": _gnu("general", "2"),
    "GPL-3.0": _gnu("general", "3"),
    "LGPL-2.0": _gnu("library general", "2"),
    "LGPL-2.1": _gnu("lesser general", "2 1"),
    "LGPL-3.0": _gnu("lesser general", "3"),
    "AGPL-3.0": _gnu("affero general", "3"),
    "MPL-2.0": "subject to the terms of the mozilla public license v 2 0",
    "MIT": "[[released]] [[distributed]] [[licensed]] under the [[terms of the]] mit license",
    "MIT-text": "permission is hereby granted free of charge to any person obtaining a copy of {{12}} to deal in {{4}} without restriction",
    "BSD": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "ISC": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "CC-BY-4.0": _creative_commons("by", "attribution"),
    "CC-BY-SA-4.0": _creative_commons("by sa", "attribution sharealike", "attribution share alike"),
    "CC-BY-NC-4.0": _creative_commons("by nc", "attribution noncommercial", "attribution non commercial"),
    "CC-BY-ND-4.0": _creative_commons("by nd", "attribution noderivatives", "attribution no derivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("by nc sa", "attribution noncommercial sharealike", "attribution non commercial share alike"),
    "CC-BY-NC-ND-4.0": _creative_commons("by nc nd", "attribution noncommercial noderivatives", "attribution non commercial no derivatives"),
    "CC0-1.0": "dedicated to the public domain under [[the]] cc0 1 0"
    " | to the extent possible under law {{20}} waived all copyright and related or neighboring rights",
    "all-rights-reserved": "copyright [[c]] {{8}} all rights reserved",
}


def _hashes(text: str) -> list[int]:
    return split_words(pa.array([text]), SEPARATORS).hashes.tolist()


class Automaton(NamedTuple):
    """States are numbered from 0; ``skips`` need no word, ``steps`` one, ``anything`` any word."""

    label: str
    steps: dict[int, tuple[int, int]]
    skips: dict[int, list[int]]
    anything: dict[int, int]
    final: int
    starts: tuple[int, ...]

    def reach(self, states: set[int]) -> set[int]:
        """These states and all that follow without a word."""
        found, todo = set(states), list(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return found

    def match(self, words: list[int]) -> int:
        """Length in words of the longest accepted start of ``words``; 0 if there is none."""
        states, longest = self.reach({0}), 0
        for i, word in enumerate(words):
            after = {to for s in states if s in self.steps for w, to in [self.steps[s]] if w == word}
            after |= {self.anything[s] for s in states if s in self.anything}
            if not after:
                break
            states = self.reach(after)
            if self.final in states:
                longest = i + 1
        return longest


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one wording.  Markup must not be nested."""
    steps, skips, anything = {}, {}, {}
    state = 0
    for part in re.findall(r"\[\[.*?\]\]|\{\{\d+\}\}|[^\[{]+", template):
        if part.startswith("{{"):
            first, n = state, int(part[2:-2])
            for _ in range(n):
                anything[state] = state + 1
                state += 1
            for s in range(first, state):
                skips.setdefault(s, []).append(state)
        else:
            first = state
            for word in _hashes(part):
                steps[state] = (word, state + 1)
                state += 1
            if part.startswith("[["):
                skips.setdefault(first, []).append(state)
    made = Automaton(label, steps, skips, anything, state, ())
    starts = made.reach({0})
    if starts & {state, *anything}:
        raise ValueError(f"template {label} must begin with wording")
    return made._replace(starts=tuple(sorted({steps[s][0] for s in starts})))


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> tuple[Automaton, ...]:
    return tuple(compile_template(label, wording) for label, text in templates for wording in text.split("|"))


def phrase_places(words: Words, phrase: list[int]) -> np.ndarray:
    """Word numbers in the slice where the phrase's words stand together in one row."""
    h, n = words.hashes, len(phrase)
    if len(h) < n:
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(h[: len(h) - n + 1] == np.uint64(phrase[0]))
    for j, word in enumerate(phrase[1:], 1):
        at = at[h[at + j] == np.uint64(word)]
    row = np.searchsorted(words.first, at, side="right")
    return at[at + n <= words.first[row]]


def template_places(words: Words, automaton: Automaton) -> list[tuple[int, int]]:
    """Accepted places as (word number, length), leftmost first and without overlaps."""
    at = np.flatnonzero(np.isin(words.hashes, np.array(automaton.starts, dtype=np.uint64)))
    ends = words.first[np.searchsorted(words.first, at, side="right")]
    found, free = [], 0
    for start, end in zip(at.tolist(), ends.tolist()):
        if start >= free and (n := automaton.match(words.hashes[start : min(end, start + automaton.final)].tolist())):
            found.append((start, n))
            free = start + n
    return found


def scan_licences(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """Label every text with the licences that its wording names.

    Reads ``doc_id`` and ``text``.  Returns for each row ``n_words``, ``n_base``
    (places of phrases), ``first_word`` and ``last_word`` (their smallest and
    largest word number, null without any), ``base_labels`` (of phrases),
    ``labels`` (of templates too; both sorted, joined by commas, empty if none)
    and ``score``, the share of the text's words that stand in such wording.  A
    null or empty text has no words and a score of 0.  Repeated rows are labelled
    alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    phrases, templates = dict(phrases), tuple(templates.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = [(_hashes(p), label) for p, label in phrases.items()]
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), SEPARATORS)
            rows = batch.num_rows
            n_words = np.diff(words.first)
            base: list[list[int]] = [[] for _ in range(rows)]
            named: list[set[str]] = [set() for _ in range(rows)]
            labels: list[set[str]] = [set() for _ in range(rows)]
            covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)

            def mark(at: int, n: int, label: str) -> int:
                row = int(np.searchsorted(words.first, at, side="right")) - 1
                labels[row].add(label)
                covered[at] += 1
                covered[at + n] -= 1
                return row

            for phrase, label in hashed:
                for at in phrase_places(words, phrase).tolist():
                    row = mark(at, len(phrase), label)
                    named[row].add(label)
                    base[row].append(at - int(words.first[row]))
            for automaton in _compiled(templates):
                for at, n in template_places(words, automaton):
                    mark(at, n, automaton.label)
            inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
            share = (inside[words.first[1:]] - inside[words.first[:-1]]) / np.maximum(n_words, 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(n_words, pa.int64()),
                "n_base": pa.array([len(b) for b in base], pa.int64()),
                "first_word": pa.array([min(b, default=None) for b in base], pa.int64()),
                "last_word": pa.array([max(b, default=None) for b in base], pa.int64()),
                "base_labels": pa.array([",".join(sorted(x)) for x in named], pa.string()),
                "labels": pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                "score": pa.array(share, pa.float64()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
