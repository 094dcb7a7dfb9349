"""Removal of repeated passages against a plain dictionary of windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tillstar.llm import repeated_passages
from tillstar.llm.fm_index import FMIndex


def brute_force(rows, length):
    """{doc_id: (words, removed words, remaining text)} by looking up every window."""
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def made_up_texts(seed, count):
    """Made-up prose of few words with shared passages, edited copies, loops and odd white space."""
    rng = random.Random(seed)
    words = ["é", "Die", "die", "x", "of", " y", "the", "and", "Zug", "a.b"]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [prose(rng.randrange(15, 60)) for _ in range(6)]
    texts = [None, "", " \t\n", "one", "a " * 300, "a b " * 90]
    for _ in range(count):
        text = prose(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "edited"
            text += passage + prose(rng.randrange(12))
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t "]) for w in text))
    return texts + texts[10:20]


@pytest.mark.parametrize("length, index_words", [(20, 1 << 20), (20, 200), (5, 500), (2, 100), (1, 300)])
def test_matches_all_windows(spark, length, index_words):
    rows = list(enumerate(made_up_texts(length, 80)))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(6)
    got = repeated_passages.without_repeats(df, length, index_words).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == brute_force(rows, length) and len(got) == len(rows)


def test_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = repeated_passages.without_repeats(df).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert repeated_passages.without_repeats(df.limit(0)).count() == 0


def test_index_finds_phrases():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 40, 50)
    words = rng.integers(0, 4, lengths.sum()).astype(np.uint64) * np.uint64(1 << 60)
    texts = [t.tolist() for t in np.split(words, np.cumsum(lengths)[:-1])]
    index = FMIndex(words, lengths, 6)
    asked = np.append(rng.integers(0, 5, 300), 4).astype(np.uint64) * np.uint64(1 << 60)
    for n in (1, 3, 6):
        starts = np.arange(len(asked) - n + 1)
        phrases = [asked[s : s + n].tolist() for s in starts]
        found = index.find(asked, starts, n)
        held = [any(p == t[i : i + n] for t in texts for i in range(len(t) - n + 1)) for p in phrases]
        assert [f >= 0 for f in found] == held
        assert all((found[i] == found[j]) == (phrases[i] == phrases[j]) for i in range(60) for j in range(60) if held[i] and held[j])
