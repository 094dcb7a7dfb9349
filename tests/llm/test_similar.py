"""Similarity groups against a comparison of every pair."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tillstar.llm import similar


def brute_force(rows, n, percent):
    """(doc_id, set size, smallest linked id) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    def lowest(g):
        return min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
    return sorted(((r[0], len(s), lowest(g)) for r, s, g in zip(rows, sets, group)), key=str)


def edited_copies(seed=3, words=120, copies=60):
    """Made-up texts: random prose, copies with few to many edits, and a passage that many share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    base = [word() for _ in range(words)]
    texts = []
    for i in range(copies):
        edited = list(base)
        for _ in range(rng.randrange(8)):
            edited[rng.randrange(words)] = word()
        texts.append(" ".join(edited))
        texts.append(passage + " " + " ".join(word() for _ in range(rng.randrange(3, 200))))
    return texts


def test_groups_match_all_pairs(spark):
    texts = [None, "", "  \t ", "One", "one", "one two", "ONE  two", "a b c d e f g", "a b c d e f g h"] + edited_copies()
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "one two"), (None, "one two"), (None, None), (3, "Été déjà É")]
    df = spark.createDataFrame([(a, b, 1.0) for a, b in rows], "doc_id long, text string, component_id double")
    for n, percent in ((4, 85), (5, 80)):
        got = similar.similar_sets(df, n, percent).select("doc_id", "n_shingles", "component_id").collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, n, percent)


def test_blocks_and_wide_signatures_change_nothing(spark, monkeypatch):
    rows = list(enumerate(edited_copies(seed=5)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(similar, "WIDE_SIGNATURE", 5)
    got = similar.similar_sets(df, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 4, 85)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert similar.similar_sets(df).count() == 0


@pytest.mark.parametrize("size", [3, 12, 40, 170, 900])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    bands = similar.Bands(85)
    for _ in range(60):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        most = similar.most_differences(len(a), len(a), 85)
        gone = rng.integers(0, most + 1) // 2
        b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 63, gone, dtype=np.uint64)]))
        common = len(np.intersect1d(a, b))
        if gone and 100 * common >= 85 * (len(a) + len(b) - common):
            assert np.intersect1d(similar.signatures(a, bands), similar.signatures(b, bands)).size
