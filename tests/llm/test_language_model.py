"""The stored model against counts and formulas worked out in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillstar.llm import language_model as lm

WORDS = "the of and to a in is it was for on as with he be at by this had not".split()


def made_up_texts(seed, n=80):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=rng.randrange(30))) for _ in range(n)]


class Plain:
    """Interpolated modified Kneser-Ney over dictionaries."""

    def __init__(self, texts):
        self.triples = Counter()
        for t in texts:
            words = ["<s>", *t.lower().split(), "</s>"]
            self.triples.update(zip(["", *words], words, words[1:]))
        self.words, self.pairs, self.before = Counter(), Counter(), Counter()
        self.after, self.after_two = defaultdict(Counter), defaultdict(Counter)
        for (t, u, w), n in self.triples.items():
            self.words[w] += n
            self.pairs[u, w] += 1
            self.after_two[t, u][w] = n
        for (u, w), n in self.pairs.items():
            self.before[w] += 1
            self.after[u][w] = n
        of = lambda c: [sum(v == i for v in c.values()) for i in (1, 2, 3, 4)]
        self.d3, self.d2, self.d1 = (lm.discounts(*of(c)) for c in (self.triples, self.pairs, self.before))

    def single(self, w):
        total = len(self.pairs)
        freed = sum(self.d1[min(n, 3)] for n in self.before.values())
        n = self.before[w]
        return max(n - self.d1[min(n, 3)], 0) / total + freed / total / (len(self.words) + 1)

    def mixed(self, after, w, d, shorter):
        if not after:
            return shorter
        total, n = sum(after.values()), after.get(w, 0)
        freed = sum(d[min(x, 3)] for x in after.values())
        return max(n - d[min(n, 3)], 0) / total + freed / total * shorter

    def probability(self, t, u, w):
        double = self.mixed(self.after.get(u), w, self.d2, self.single(w))
        return self.mixed(self.after_two.get((t, u)), w, self.d3, double)


@pytest.mark.parametrize("limit", [lm.COUNT_LIMIT, 3])
def test_scores_match_plain_counts(spark, monkeypatch, limit):
    if limit == 3:  # several shards and blocks
        monkeypatch.setattr(lm, "SHARD_BYTES", 800)
        monkeypatch.setattr(lm, "BLOCK_TOKENS", 50)
        monkeypatch.setattr(lm, "FREQUENT_BYTES", 30)
    texts = made_up_texts(1)
    model = lm.train(spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string"))
    assert (0 < len(model.frequent) < len(WORDS)) == (limit == 3)
    plain = Plain([*texts, ""])
    asked = [*made_up_texts(2, 20), "never seen words", None, "", "THE of"]
    rows = [(i, t, 0) for i, t in enumerate(asked)] + [(3, asked[3], 0)]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert len(got) == len(rows) and model.tokens == sum(plain.words.values())
    for r in got:
        words = [*(asked[r.doc_id] or "").lower().split(), "</s>"]
        expected = sum(math.log10(plain.probability(t, u, w)) for t, u, w in zip(["", "<s>", *words], ["<s>", *words], words))
        base = sum(math.log10((plain.words[w] + 1) / (model.tokens + len(plain.words) + 1)) for w in words)
        assert r.score == pytest.approx(expected) and r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in plain.words for w in words))
    for t, u in (("of", "the"), ("", "<s>"), ("<s>", "the"), ("unseen", "the"), ("the", "unseen")):
        total = sum(plain.probability(t, u, w) for w in plain.words) + plain.probability(t, u, "another")
        assert total == pytest.approx(1.0)


def test_no_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(empty)
    assert lm.score_texts(empty, model).count() == 0
    row = lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_known, row.score) == (0, 0.0)


def test_counts_beyond_the_short_field(spark):
    text = "ha " * 70_000
    model = lm.train(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    row = lm.score_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.train_tokens == 70_001 and -2_000 < row.score < 0


def test_models_in_a_store_that_is_not_mounted(spark, monkeypatch, tmp_path):
    texts = made_up_texts(5), made_up_texts(6)
    models = [lm.train(spark.createDataFrame([(i, t) for i, t in enumerate(x)], "doc_id long, text string")) for x in texts]
    word, before, first = lm.tokens(lm.split_words(lm.pa.array(texts[0])))
    mounted = [lm.probabilities(m, before, word, first)[0] for m in models]
    lm._mapped.cache_clear()
    monkeypatch.setattr(lm, "plain_path", lambda uri: None)
    monkeypatch.setattr(lm.tempfile, "tempdir", str(tmp_path))
    fetched = [lm.probabilities(m, before, word, first)[0] for m in models]
    lm._mapped.cache_clear()
    assert all((a == b).all() for a, b in zip(mounted, fetched)) and (fetched[0] != fetched[1]).any()
    assert sorted(p.name for p in tmp_path.iterdir()) == sorted(m.folder.rsplit("/", 1)[1] for m in models)


def test_each_shard_is_counted_in_one_pass():
    batch = lm.pa.record_batch({"text": made_up_texts(7)})
    often = np.array([], dtype=np.uint64)
    seen = [{b.column("shard")[0].as_py() for b in lm._count_triples(5, often, turn)([batch])} for turn in range(lm.PASSES)]
    assert seen == [set(range(turn, 5, lm.PASSES)) for turn in range(lm.PASSES)]
