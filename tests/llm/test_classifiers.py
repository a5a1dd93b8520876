"""Quality selection and toxicity grades: held-out accuracy on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from terroir.llm import quality, toxicity

DOCUMENTS = "doc_id long, text string, target string, key string"
LABELS = "doc_id long, quality int, toxic int"


def made_up(count, odd, share=0.25, seed=3):
    """Random words; every fourth text or so is odd in the way ``odd`` makes it."""
    rng = random.Random(seed)
    words = [a + b for a in "ba ce di fo gu".split() for b in "lat mon rik sul ten".split()]
    rows, marks = [], []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        marks.append(rng.random() < share)
        rows.append((i, " ".join(odd(rng, text) if marks[-1] else text), "x", None))
    return rows, marks


def test_quality_keeps_what_resembles_good_texts(spark):
    rows, junk = made_up(600, lambda rng, text: [w + "$$$" for w in text])
    extra = [(1000, None, "x", "y"), (1001, "", None, None), rows[0], (None, rows[1][1], "x", None)]
    documents = spark.createDataFrame(rows + extra, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(not junk[i]), 0) for i in range(300)] + [(None, 1, 0), (7, None, None)], LABELS)
    kept = [r.doc_id for r in quality.resample(documents, labels).collect()]
    clean = {i for i, j in enumerate(junk) if not j}
    assert set(kept) - {None} - clean == set() and clean - set(kept) == set()
    assert kept.count(0) == 2 * (not junk[0])
    assert quality.resample(documents.limit(0), labels).count() == 0
    assert quality.resample(documents, labels.limit(0)).count() == 0


def test_one_word_is_little_evidence(spark):
    documents = spark.createDataFrame([(1, "word"), (2, "word " * 50)], "doc_id long, text string")
    ratio = lambda weight: {r.doc_id: r.log_ratio for r in quality.importance(documents, np.full(1 << 16, weight), 100.0, 7).collect()}
    slight, strong = ratio(-0.4), ratio(-2.0)
    assert slight[1] > -0.15 > slight[2] and max(strong.values()) < -0.15


def test_sampling_matches_drawing_one_by_one(spark):
    """Kept shares of seven levels of importance, against drawing with replacement until as many texts are met."""
    levels, each, sharpness = np.linspace(-0.9, 0.1, 7), 1500, 6.0
    ratio = np.repeat(levels, each)
    shares = []
    for seed in range(4):
        keys = sharpness * ratio + quality.gumbel(np.arange(len(ratio)), seed)
        table = spark.createDataFrame(list(zip(range(len(ratio)), ratio.tolist(), keys.tolist())), "doc_id long, log_ratio double, key double")
        kept = np.array([r.doc_id for r in quality.sampled(table, sharpness, 20.0).collect()])
        shares.append(np.bincount(kept // each, minlength=len(levels)) / each)
    rng, weight, met = np.random.default_rng(1), np.exp(sharpness * ratio), []
    for _ in range(4):
        drawn = rng.choice(len(ratio), 2_000_000, p=weight / weight.sum())
        first = np.sort(np.unique(drawn, return_index=True)[1])[: len(kept)]
        assert len(first) == len(kept)
        met.append(np.bincount(drawn[first] // each, minlength=len(levels)) / each)
    shares, met = np.mean(shares, axis=0), np.mean(met, axis=0)
    assert np.abs(shares - met).max() < 0.03 and shares[0] < 0.2 and 0.3 < shares[2] < 0.8 and shares[-1] > 0.99


def test_kth_largest_is_exact(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=500)] + [0.5] * 40 + [-1e9, 1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 100, 190, 541, 542):
        assert quality.kth_largest(table, "v", k, bins=16) == sorted(values, reverse=True)[k - 1]


def test_toxic_texts_are_found_and_graded(spark):
    def insult(rng, text):  # made-up insults
        for _ in range(rng.choice([1, 3, 12])):
            text.insert(rng.randrange(len(text)), "zorg" + rng.choice(["", "ish", "ling."]))
        return text

    rows, toxic = made_up(1200, insult)
    documents = spark.createDataFrame([*rows, (5000, None, None, None), (5001, "", None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(600)], LABELS)
    graded = {r.doc_id: r for r in toxicity.severity(documents, toxicity.train(documents, labels)).collect()}
    assert [graded[i].is_toxic for i in range(600, 1200)] == toxic[600:]
    assert not graded[5000].is_toxic and graded[5000].expected_severity == graded[5001].expected_severity
    counts = np.array([r[1].count("zorg") for r in rows])
    means = [np.mean([graded[i].expected_severity for i in np.flatnonzero(counts == n)]) for n in (0, 1, 3, 12)]
    assert means == sorted(means)
    empty = toxicity.severity(documents.limit(0), toxicity.train(documents, labels.limit(0)))
    assert empty.count() == 0
