"""Language model scores: exact word statistics, normalised chances, held-out gain, gradients."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from terroir.llm import scoring
from terroir.llm.attention import Attention, gathering, windows

RANKS = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()


def test_scores_of_a_small_corpus(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 40)
    rng = random.Random(8)
    parts = ["the", "tion", "ing", "ver", "er", "an", "st", "ou"]
    cycle = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(90)]
    text = lambda n: " ".join((cycle * 3)[rng.randrange(90) :][:n])  # context tells the next word
    rows = [(i, text(rng.randrange(1, 120)), "x") for i in range(400)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "É a b\nC", "x"), (903, "w" * 3000 + " x" * 20000, "x"), rows[3], (None, "no id", "x")]
    found = scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3), RANKS).collect()
    words = {i: (t or "").encode().lower().split() + ["end"] for i, t, _ in rows}
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    count = Counter()
    for i, _, _ in rows:
        if not held(i):
            count.update(words[i])
    total = sum(count.values())
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    for r in found:
        expected = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(words[r.doc_id]), sum(count[w] > 0 for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(expected) and r.score < 0
    out = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)
    assert scoring.scored(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_chances_add_up_to_one():
    rng = np.random.default_rng(3)
    single = rng.integers(0, 50, 3000).astype(float)
    place = np.minimum(np.arange(3000), scoring.COMMON - 1)
    class_of = scoring.classes(single, place, rng.integers(0, 3, (scoring.COMMON,) * 2).astype(float))
    pairs = rng.integers(0, 3, (3000, 3000))
    follow = np.array([np.bincount(class_of, weights=row, minlength=scoring.SINGLE + scoring.GROUPS) for row in pairs])
    model = scoring.LanguageModel.of(single, place, class_of, follow)
    start = rng.integers(0, 3000, 40)
    ids = np.concatenate([np.append(start, i) for i in range(3000)])
    every = model.scores(ids, np.arange(3001) * 41) - model.scores(np.tile(start, 3000), np.arange(3001) * 40)
    every += np.log(pairs[start[-1]] + model.plus)
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-3)


def test_gradient_matches_differences():
    rng = np.random.default_rng(4)
    model = Attention(20, 6, size=4, hidden=5)
    model.weights = {k: rng.normal(size=v.shape) * 0.5 for k, v in model.weights.items()}
    now, last, target = rng.integers(0, 20, (2, 3, 32)).tolist() + [rng.integers(0, 6, (3, 32))]
    now, last, counted = np.array(now), np.array(last), rng.random((3, 32)) < 0.7
    loss = lambda: -model.log_chance(now, last, target, counted).mean()
    for name, slope in model.gradient(now, last, target, counted).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, step = model.weights[name][at], 1e-5
        model.weights[name][at] = old + step
        up = loss()
        model.weights[name][at] = old - step
        assert slope[at] == pytest.approx((up - loss()) / (2 * step), rel=1e-3)
        model.weights[name][at] = old


def test_batched_attention_equals_a_plain_loop():
    rng = np.random.default_rng(5)
    model = Attention(20, 6, size=4, hidden=5)
    w = model.weights = {k: rng.normal(size=v.shape) for k, v in model.weights.items()}
    first = np.array([0, 7, 90, 110])  # texts of one window and of several
    places, counted = windows(np.zeros(110), first)
    now, last, target = rng.integers(0, 20, 110)[places], rng.integers(0, 20, 110)[places], rng.integers(0, 6, 110)[places]
    expected = []
    for row, place in zip(*np.nonzero(counted)):
        x = w["now"][now[row]] + w["last"][last[row]] + w["place"]
        share = np.exp(x[: place + 1] @ w["key"] @ (x[place] @ w["query"]) / 2)
        z = share @ (x[: place + 1] @ w["value"]) / share.sum()
        y = np.maximum(x[place] @ w["direct"] + z @ w["gathered"] + w["shift"][0], 0) @ w["out"] + w["base"][0]
        expected.append(y[target[row, place]] - np.log(np.exp(y).sum()))
    assert model.log_chance(now, last, target, counted) == pytest.approx(np.array(expected))


def test_places_that_are_only_context_gather_nothing():
    _, counted = windows(np.zeros(1600), np.array([0, 1600]))
    gathers = np.zeros_like(counted)
    for some, own in gathering(counted):
        gathers[some, own] = True
    assert (gathers == counted).all() and gathers.sum() == 1600


def test_windows_count_every_place_once():
    first = np.cumsum([0, 0, 1, 31, 32, 33, 58, 59, 500, 0])
    places, counted = windows(np.zeros(first[-1]), first)
    assert sorted(places[counted].tolist()) == list(range(first[-1]))
    start = first[np.searchsorted(first, places[:, 0], side="right") - 1]
    behind = np.arange(places.shape[1]) + np.zeros_like(places)
    assert (behind >= np.minimum(places - start[:, None], 16))[counted].all()


def test_every_window_of_every_training_text_teaches(spark, monkeypatch):
    taught = []
    teach = scoring.teach
    monkeypatch.setattr(scoring, "teach", lambda *given: taught.append(teach(*given)))
    monkeypatch.setattr(scoring, "LEAST_WINDOWS", 1)
    rows = [(i, "the sea " * (i % 7)) for i in range(300)] + [(None, "a long text " * 3000)]
    table = scoring.tokenised(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), RANKS).cache()
    ids = len(scoring.starts_word(scoring.encoding(RANKS)))
    scoring.learn_model(table, scoring.tallied(table, lambda i, first: scoring.pair_keys(i, first, ids - 1)), ids)
    sizes = [len(r.ids) // 2 for r in table.where("not held_out").collect()]
    assert sum(taught) == len(windows(np.zeros(sum(sizes)), np.cumsum([0, *sizes]))[0])


def test_rare_ids_are_told_apart_as_context(spark):
    encoder = scoring.encoding(RANKS)
    tokens = (encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab))
    words = [t.decode().strip() for t in tokens if re.fullmatch(rb" [a-z]{4,}", t)][:1580]
    common, cues, answers = words[:1500], words[1500:1540], words[1540:]
    held = [i for i in range(10_000) if zlib.crc32(str(i).encode()) % 5 == 1]
    rows = [(None, " ".join(common))] * 6 + [(None, f"{c} {a}") for c, a in zip(cues, answers)] * 4
    right = [f"{c} {a}" for c, a in zip(cues, answers)]
    wrong = [f"{c} {a}" for c, a in zip(cues, answers[1:] + answers[:1])]
    rows += list(zip(held, right + wrong))
    score = {r.doc_id: r.score for r in scoring.scored(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).collect()}
    assert all(score[a] > score[b] + 0.5 for a, b in zip(held[:40], held[40:80]))
