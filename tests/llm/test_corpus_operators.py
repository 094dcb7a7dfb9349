"""Corpus operators against plain Python, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillstar.llm import chat, graph, language_id, licences, mixing, packing, personal_data, similar, spot_signatures, tagger, top_vectors

DOCS = "doc_id long, text string, lang string, source string, score double"


def documents(spark, texts, langs=None, sources=None):
    """Made-up rows with a column whose name some results also use."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# ---------------------------------------------------------------- graph


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (300, 299), (300, 299)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(41)) and all(found[100 + i] == 100 for i in range(30))
    assert (found[300], found[299]) == (299, 299) and len(found) == 73
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


# ---------------------------------------------------------------- one of each


def test_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near = text.replace("w59", "other")
    rows = [(4, text), (2, near), (9, text), (2, near), (5, None), (6, ""), (5, None), (7, "something else entirely new here")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    kept = similar.keep_one_of_each(df).orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [2, 5, 5, 6, 7] and kept[0].text == near and df.columns == list(kept[0].asDict())


# ---------------------------------------------------------------- licences


def test_base_phrases_and_templates(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "released under the MIT-license; mit license? MIT  License!",
        "This is licensed under CC BY-NC 4.0 and licensed under cc by 3.0",
        "Copyright (c) 2020 Some Made-up Name. All rights reserved.",
        "apache licenses", None, "", "gnu general", "éapache license",
    ]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    told = [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows]
    assert told[0] == (1, 3, 3, "apache", "Apache-2.0,apache")
    assert told[1] == (3, 3, 7, "mit", "MIT,mit")
    assert told[2] == (2, 4, 12, "cc-by", "CC-BY-NC-4.0,cc-by")
    assert told[3] == (0, None, None, "", "all-rights-reserved")
    assert all(t == (0, None, None, "", "") for t in told[4:])
    assert [r.n_words for r in rows[5:8]] == [0, 0, 2] and all(0 <= r.score <= 1 for r in rows) and rows[0].score == 1


GNU = "This is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License. To view a copy of this license, visit the site."


@pytest.mark.parametrize("notice, label", [
    (GNU.format("General", "2"), "GPL-2.0,gpl"),
    (GNU.format("General", "3"), "GPL-3.0,gpl"),
    (GNU.format("Library General", "2"), "LGPL-2.0"),
    (GNU.format("Lesser General", "2.1"), "LGPL-2.1"),
    (GNU.format("Lesser General", "3"), "LGPL-3.0"),
    (GNU.format("Affero General", "3"), "AGPL-3.0"),
    ("modify it under the terms of version 2 of the GNU General Public License as published", "GPL-2.0,gpl"),
    (COMMONS.format("Attribution"), "CC-BY-4.0"),
    (COMMONS.format("Attribution-ShareAlike"), "CC-BY-SA-4.0"),
    (COMMONS.format("Attribution-NonCommercial"), "CC-BY-NC-4.0"),
    (COMMONS.format("Attribution-NoDerivatives"), "CC-BY-ND-4.0"),
    (COMMONS.format("Attribution-NonCommercial-ShareAlike"), "CC-BY-NC-SA-4.0"),
    (COMMONS.format("Attribution-NonCommercial-NoDerivatives"), "CC-BY-NC-ND-4.0"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
])
def test_full_notices(spark, notice, label):
    assert licences.scan_licences(documents(spark, [notice])).first().labels == label


def test_templates_need_every_mandatory_word():
    made = licences.compile_template("x", "[[the]] permission {{2}} is granted")
    match = lambda text: made.match(licences._hashes(text))
    assert match("permission is granted") == 3 and match("the permission of me is granted today") == 6
    assert match("permission of all of us is granted") == 0 and match("permission is not granted") == 0


# ---------------------------------------------------------------- vectors


def test_top_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.standard_normal(9)]) for i in range(300)]
    rows[7] = (7, list(rows[100][1]))  # a tie with the query itself
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, []), (905, [2.0]), (None, [1.0])]
    df = spark.createDataFrame([(a, b, 1) for a, b in rows], "vec_id long, embedding array<double>, score int")
    good = {i: np.pad(np.floor(1024 * np.array(v)).astype(int), (0, 9 - len(v))) for i, v in rows if i is not None and i not in (900, 901, 902, 903)}
    got: dict[int, list] = {}
    for r in top_vectors.top_vectors(df, F.col("vec_id") % 100 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (0, 100, 200):
        scores = sorted(((i, int(v @ good[q])) for i, v in good.items() if i != q), key=lambda x: (-x[1], x[0]))
        assert got[q] == scores[:10]
    assert top_vectors.top_vectors(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("slices", [1, 3, 12])
def test_sliced_block_finds_the_best_at_any_precision(slices):
    rng = np.random.default_rng(slices)
    values, queries = rng.integers(-500, 900, (130, 6)), rng.integers(-700, 700, (9, 6))
    for q, rows, exact in top_vectors.SlicedBlock(values, slices).best(queries, 5):
        assert sorted(exact)[::-1][:5] == sorted((values @ queries[q]).tolist())[::-1][:5]
        assert (values[rows] @ queries[q] == exact).all()


# ---------------------------------------------------------------- fingerprints


def test_fingerprints_tell_edits(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "is"]) if rng.random() < 0.3 else "".join(rng.choice("abcdef") for _ in range(5))
    text = " ".join(word() for _ in range(400))
    texts = [text, text.upper(), text[:1800] + " tail", "x y", "x y", "", None, "the the", " ".join(word() for _ in range(400))]
    marked = spot_signatures.fingerprints(documents(spark, texts), {"text": "fingerprint"}).orderBy("doc_id").collect()
    prints = [r.fingerprint for r in marked]
    assert prints[0] == prints[1] and prints[3] == prints[4] != "" and prints[5] == prints[6] == "" and prints[7] != ""
    sets = [spot_signatures.read(p) for p in prints]
    assert [spot_signatures.written(s) for s in sets] == prints
    exact = len({*sets[0]} & {*sets[2]}) / len({*sets[0]} | {*sets[2]})
    assert spot_signatures.likeness(sets[0], sets[2]) == pytest.approx(exact) and exact > 0.6
    assert spot_signatures.likeness(sets[0], sets[8]) < 0.1 and spot_signatures.likeness(sets[0], sets[5]) == 0


def test_fingerprint_groups_match_all_pairs(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("abcdefgh") for _ in range(5)) if i % 3 else "the" for i in range(240)]
    texts = []
    for i in range(30):
        edited = list(base if i % 2 else reversed(base))
        for _ in range(rng.randrange(12)):
            edited[rng.randrange(240)] = "".join(rng.choice("xyz") for _ in range(6))
        texts.append(" ".join(edited))
    marked = spot_signatures.fingerprints(documents(spark, texts), {"text": "fingerprint"})
    names = sorted({r.fingerprint for r in marked.collect()})
    group = {n: n for n in names}
    for a in names:
        for b in names:
            if a < b and spot_signatures.likeness(spot_signatures.read(a), spot_signatures.read(b)) >= 0.8:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {n: new if g == old else g for n, g in group.items()}
    found = {r.fingerprint: r.group for r in spot_signatures.near_duplicates(marked, 0.8).collect()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    assert found == {n: g for n, g in group.items() if sizes[g] > 1} and found


# ---------------------------------------------------------------- chat

CONTROL = "</s>[INST] ok [/INST]"  # made up: a text that looks like control tokens


def test_chat_windows_hold_every_turn(spark):
    rng = random.Random(5)
    said = lambda: " ".join("word" for _ in range(rng.randrange(1, 60)))
    rows = []
    for c in range(12):
        rows += [(c, 0, "system", f"rules {c}")] if c % 2 else []
        rows += [(c, i + 1, ["user", "assistant"][i % 2], f"{i} " + said()) for i in range(rng.randrange(1, 40))]
    rows += [(50, 0, "system", "alone"), (51, 3, None, None), (52, 1, "user", CONTROL), (52, 2, "assistant", r"<\s> [\\INST] <|im_end|>" + CONTROL)]
    rows += [(53, 1, "assistant", "same"), (53, 1, "assistant", "same"), (None, 1, "assistant", "no id"), (54, 1, "tool\n", "x" * 9000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window int")
    windows = chat.chat_windows(df, budget=160, history=40)
    got = {r.conv_id: r for r in chat.conversation_digest(windows).collect()}
    for c in {r[0] for r in rows}:
        turns = [((r or ""), (t or "")) for _, _, r, t in sorted([x for x in rows if x[0] == c], key=lambda x: (x[1], x[2] or "", x[3] or ""))]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns) and got[c].loss_chars == len(learned)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    long = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(long) > 2 and all("rules 1" in w.formatted for w in long) and long[1].n_repeated > 1
    assert all(len(re.findall(r"word|[0-9]+", w.formatted)) < 160 for w in long)
    assert chat.chat_windows(df.limit(0)).count() == 0


# ---------------------------------------------------------------- personal data


def test_pattern_spans():
    text = "Mail a.b+c@host.example, x@y; 10.0.0.256 10.0.0.1.5, 4111 1111 1111 1111 +49 (30) 123-4567 é@a.b"
    found = {k: [text[a:b] for a, b in v] for k, v in personal_data.pattern_spans(text).items()}
    assert found == {"email": ["a.b+c@host.example"], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"], "phone": ["+49 (30) 123-4567"]}


def test_pattern_spans_in_very_long_numbers():
    run = "7" * 300_000
    text = f"{run} {run}.1.2.3 {'0' * 5000}9.1.2.3.4.5.6.7 {run}.1.2"
    a = 2 * len(run) + 8
    assert personal_data.pattern_spans(text)["ip"] == [(a, a + 5007), (a + 5008, a + 5015)]
    texts = ["1.2.3.4.5", "a1.2.3.256.1.2.3.4", "1..2.3.4.5", "255.255.255.255", "1.2.3.4x5.6.7.8", "01.002.0003.4"]
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for t in texts:
        wanted = [m.span() for m in plain.finditer(t) if all(int(p) <= 255 for p in m[0].split("."))]
        assert personal_data.pattern_spans(t)["ip"] == wanted


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = tagger.Tagger(3, hidden=3, size=4)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    kinds, tags = rng.integers(1, 9, (4, 6)), rng.integers(0, 3, (4, 6))
    _, grad = model.gradients(kinds, tags)
    for name in model.p:
        at = tuple(rng.integers(0, n) for n in model.p[name].shape) if name != "embed" else (int(kinds[0, 0]), 1)
        losses = []
        for step in (1e-3, -2e-3):
            model.p[name][at] += step
            losses.append(model.gradients(kinds, tags)[0])
        model.p[name][at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(float(grad[name][at]), rel=0.05, abs=2e-3), name


def test_tagger_on_unseen_lines_and_masking(spark):
    model = personal_data.trained_tagger()
    kinds, tags = personal_data.tagged_windows(list(personal_data.made_up_lines(400, seed=77)))
    found = model.decode(kinds)
    assert (found == tags)[kinds > 0].mean() > 0.95 and ((found > 0) & (tags > 0)).sum() > 0.85 * (tags > 0).sum()
    texts = ["Write to a@b.example now, +49 30 1234567.", None, "", "Nothing here but words. " * 2000 + "ip 10.1.2.3", "in 2024 and 1999"]
    masked = [r.text for r in personal_data.mask_personal_data(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert masked[0] == "Write to [EMAIL] now, [PHONE]." and masked[1:3] == [None, ""]
    assert masked[3].endswith("ip [IP]") and masked[4] == texts[4]
    rows = personal_data.find_personal_data(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.n_ip for r in rows] == [0, 0, 0, 1, 0] and rows[3].spans == "ip:48003:48011"


def test_loose_addresses_are_masked_whole(spark):
    model = personal_data.trained_tagger()
    addresses = [  # made up
        "info @ university-hospital . example",
        "maximiliana.featherstonehaugh-cholmondeley @ host . example",
        "a" * 64 + " @ host.example",
        "bartholomew.montgomery @ " + "department-of-" * 4 + "physics . example",
        "info @ " + "b" * 63 + " . example",
    ]
    before = ["", "Order 12 was placed by the office, so please write to ", "some words " * 30 + "write to "]
    texts = [b + a + after for a in addresses for b in before for after in ("", " and wait for an answer")]
    masked = [r.text for r in personal_data.mask_personal_data(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert masked == [b + "[EMAIL]" + after for _ in addresses for b in before for after in ("", " and wait for an answer")]


# ---------------------------------------------------------------- packing


def test_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["alpha", "don't", "x.'s", "a|b", "|", "3.14", "Éa—b", "名前", "é", " ", "ß!"]) for _ in range(rng.randrange(90))) for _ in range(150)]
    texts += [None, "", " \n", "<|endoftext|> A<|startoftext|>b", "<|ENDOFTEXT|>", "word " * 500]
    docs = documents(spark, texts).repartition(5)
    pieces = packing.pack_documents(docs, path, size=64).collect()
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [(p.start, p.length) for p in own] == [(a, min(64, len(ids) - a)) for a in range(0, len(ids), 64)]
        assert [p.ids_crc32 for p in own] == [packing.zlib.crc32(ids[a : a + 64].tobytes()) for a in range(0, len(ids), 64)]
    placed: dict[int, list] = {}
    for p in pieces:
        placed.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in placed.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(placed) <= 1.1 * sum(p.length for p in pieces) / 64 + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


# ---------------------------------------------------------------- languages


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"], "cc": ["que", "ión", "los", "ra"]}
    made = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    langs = [rng.choice(list(syllables)) for _ in range(240)]
    texts = [made(x, 30) for x in langs]
    train = documents(spark, texts[:120], langs=dict(enumerate(langs[:120])))
    samples = language_id.sample_languages(train)
    assert sorted(samples) == ["aa", "bb", "cc"] and language_id.sample_languages(train) == samples
    tests = [*texts[120:], None, "", "123 !?", "x" * 5000]
    rows = language_id.identify_languages(documents(spark, tests), samples).orderBy("doc_id").collect()
    assert np.mean([r.lang_pred == x for r, x in zip(rows, langs[120:])]) > 0.98
    assert [r.lang_pred for r in rows[120:123]] == ["und"] * 3 and rows[123].lang_pred in samples
    assert all(0 <= r.lang_score <= 1 and r.score == 0.5 for r in rows)
    assert language_id.identify_languages(documents(spark, ["a b"]), {}).first().lang_pred == "und"


def test_automaton_accepts_exactly_the_substrings():
    text = "abcbcabcc"
    steps = language_id.suffix_automaton(np.frombuffer(text.encode(), dtype=np.uint8))

    def accepts(word):
        state = 0
        for c in word.encode():
            if c not in steps[state]:
                return False
            state = steps[state][c]
        return True

    words = {text[i:j] for i in range(9) for j in range(i + 1, 10)}
    assert all(accepts(w) for w in words)
    assert not any(accepts(a + b + c) for a in "abc" for b in "abc" for c in "abc" if a + b + c not in words)


# ---------------------------------------------------------------- mixing


def test_budgets_are_met_by_whole_documents(spark):
    rng = random.Random(6)
    sources = {i: rng.choice(["a", "a", "a", "b", "c", None]) for i in range(900)}
    texts = ["w " * rng.randrange(60) for _ in range(898)] + [None, ""]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 900
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    total = {s: sum(len(t.split()) for i, t in enumerate(texts) if t and sources[i] == s) for s in set(sources.values())}
    wanted = mixing.targets(total, (5, 2, 1), 3)
    for s in total:
        own = [r for r in rows if sources[r.doc_id] == s]
        assert {(r.source_size, r.target) for r in own} == {(total[s], wanted[s])}
        assert abs(sum(r.taken for r in own) - wanted[s]) <= 1 and all(r.taken <= 3 * r.size for r in own)
    assert sum(wanted.values()) == pytest.approx(sum(total.values()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("lengths, counts, budget, taken", [
    ([300_000], [2], 250_000, [1]),
    ([300_000], [2], 140_000, [0]),
    ([90_000, 400_000], [1, 3], 50_000, [1, 0]),
])
def test_budgets_of_very_long_documents(lengths, counts, budget, taken):
    assert mixing.fill_budget(np.array(lengths), np.array(counts), budget).tolist() == taken


def test_targets_reshare_what_a_source_cannot_give():
    assert mixing.targets({"a": 10, "b": 1000, "c": 0}, (5, 2, 1), 3) == {"a": 30.0, "b": 980.0, "c": 0.0}
    assert mixing.targets({}, (1,), 3) == {}


def test_slots_do_not_change_how_many_are_taken(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_ROWS", 9)
    docs = documents(spark, ["one two three"] * 200, sources={i: "ab"[i % 2] for i in range(200)})
    rows = mixing.mix_sources(docs).collect()
    assert sum(r.taken for r in rows) == pytest.approx(600, abs=3)
