"""Benchmark search against full edit-distance tables."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from terroir.llm import contamination
from terroir.llm.contamination import EDITS, Q, contaminated


def fewest_edits(pattern, text):
    """Edits of the pattern against its best stretch of the text."""
    row = np.zeros(len(text) + 1, dtype=int)
    letters, lanes = np.array(list(text)), np.arange(len(text) + 1)
    for i, c in enumerate(pattern, 1):
        best = np.minimum(row + 1, np.append(i, row[:-1] + (letters != c)) if len(text) else i)
        row = np.minimum.accumulate(best - lanes) + lanes
    return int(row.min())


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + 1] = rng.choice([[], ["x"], [text[at], "y"]])
    return "".join(text)


def test_finds_what_full_alignment_finds(spark):
    rng = random.Random(2)
    sentence = lambda n: " ".join("".join(rng.choice(["an", "er", "th", "é", "in"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))
    items = [(i, sentence(rng.choice([3, 20, 60]))) for i in range(12)] + [(50, None), (51, ""), (52, "short"), (3, "repeat of an item id here")]
    rows = [(1000, None, "x"), (1001, "", "x"), (1002, "wörd " * 20000 + items[1][1], "x")]
    for i in range(120):
        text = sentence(rng.randrange(0, 150))
        for _ in range(rng.randrange(3)):
            item = edited(rng, rng.choice(items[:12])[1], rng.choice([0, 1, 3, 6, 12]))
            text += rng.choice([" ", "\n\n "]) + rng.choice([item, item.upper()]) + " " + sentence(rng.randrange(30))
        rows.append((i, text, "x"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda text: " ".join((text or "").lower().split())
    expected = {}
    for i, item in items:
        item = plain(item)
        budget = min(int(EDITS * len(item)), max(len(item) // Q - 1, 0))
        for d, text, _ in rows if len(item) >= Q else []:
            edits = fewest_edits(item, " ".join((text or "").lower().split()))
            if edits <= budget:
                expected[d, i] = edits
    for limit in (300, 10**6):
        found = contaminated(documents, benchmark, limit).collect()
        assert {(r.doc_id, r.item_id): r.edits for r in found} == expected
    texts = {d: (t or "").lower() for d, t, _ in rows}
    by_item = {i: t for i, t in items if i != 3}
    for r in found:
        if r.item_id != 3 and r.edits == 0:
            assert plain(texts[r.doc_id][r.from_char : r.to_char]) == plain(by_item[r.item_id])
    assert contaminated(documents.limit(0), benchmark).count() == contaminated(documents, benchmark.limit(0)).count() == 0
    assert contamination.Q == 8


def test_long_items_do_not_hide_short_documents():
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefgh ij") for _ in range(n)).replace("  ", " a").strip().ljust(n, "k")
    items = [letters(8000), letters(80), letters(150)]
    texts = []
    for i in range(300):
        item, size = rng.choice([(items[1], 90), (items[2], 200)])
        before = rng.choice([0, (size - len(item)) // 2, size - len(item)])
        texts.append(letters(before) + item + letters(size - len(item) - before) if i % 3 else letters(size))
    found = contamination.Benchmark([0, 1, 2], items).matches(pa.array(texts))
    assert {(d, t) for d, t, *_ in found} == {(d, t) for d, text in enumerate(texts) for t, item in enumerate(items) if item in text}


def test_long_rules_are_counted_as_a_whole():
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    items = [words(10) + "-" * 200 + words(5), words(3) + "=-" * 150 + words(2), "*" * 120, words(20)]
    texts = ["-" * 500_000, "=-" * 250_000, "-" * 3000 + items[0] + "-" * 3000, words(9) + "=-" * 700 + items[1][3:], "*" * 119, "*" * 100_000, words(50) + items[3]]
    began = time.monotonic()
    found = contamination.Benchmark([0, 1, 2, 3], items).matches(pa.array(texts))
    assert time.monotonic() - began < 20
    assert {(d, t): e for d, t, e, *_ in found} == {(2, 0): 0, (3, 1): 3, (4, 2): 1, (5, 2): 0, (6, 3): 0}
