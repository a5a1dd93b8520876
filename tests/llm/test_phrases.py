"""Phrase mining: every phrase counted and scored one by one, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from terroir.llm import phrases


def counted_plainly(rows: list[tuple], best: int) -> list[tuple]:
    """All phrases of all texts, with exact integers."""
    counts = defaultdict(Counter)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    result = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        common = [p for p, n in f.items() if len(p) > 1 and n >= 30]
        dropped = {q[i : i + n] for q in common for n in range(2, len(q)) for i in range(5 - n) if 100 * f[q] >= 80 * f[q[i : i + n]]}
        found = []
        for p in set(common) - dropped:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(result)


def made_up(seed: int, texts: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["The", "of", "é", "New", "York", "city", "a", "b", "c", "zz", "İs"]
    fixed = ["new york city hall", "as well as", "x1 x2 x3 x4 x5", "at \t last"]
    rows = []
    for i in range(texts):
        parts = [rng.choice(fixed) if rng.random() < 0.15 else words[min(int(rng.expovariate(0.4)), 10)] for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([" ", " ", " ", ", ", "\n", ". ", "  "]) for p in parts)))
    return rows


@pytest.mark.parametrize("best", [5, 40, 2000])
def test_equals_plain_counts(spark, best):
    rows = made_up(3, 900) + [("en", None), ("de", ""), ("de", "few words")]
    table = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "doc_id long, lang string, text string, score int").repartition(5)
    found = sorted(tuple(r) for r in phrases.collocations(table, best).collect())
    assert found == counted_plainly(rows, best)


def test_long_text_without_marks(spark):
    rng = random.Random(5)
    rows = [("en", " ".join(rng.choice("abcdef") * 3 for _ in range(30_000)))] * 2
    table = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.collocations(table).collect()) == counted_plainly(rows, 2000)


def test_blocks_may_cut_anywhere(monkeypatch):
    import numpy as np
    import pyarrow as pa

    text = "one two, three four five six  seven. eight " * 20
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "seed": [7, 7], "text": [text, text]})
    whole = np.concatenate([b.keys for _, b in phrases.blocks(batch)])
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 9)
    assert (np.concatenate([b.keys for _, b in phrases.blocks(batch)]) == whole).all()
    grams = lambda blocks: {int(k) for _, b in blocks for keys, ok in [phrases.grams(b.keys, 4)] for k in keys[-1][ok]}
    assert grams(phrases.blocks(batch, overlap=True)) == {int(k) for keys, ok in [phrases.grams(whole, 4)] for k in keys[-1][ok]}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_of_few_keys_are_small_when_sent(spark):
    import pickle

    import numpy as np

    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 1000)
    table = spark.createDataFrame([(int(k),) for k in keys], "key long")
    sent = pickle.dumps(phrases.key_filter(table))
    assert len(sent) < 100_000
    received = pickle.loads(sent)
    assert phrases.may_hold(received, keys.view(np.uint64)).all()
    assert phrases.may_hold(received, (keys + 2**40).view(np.uint64)).sum() < 10
