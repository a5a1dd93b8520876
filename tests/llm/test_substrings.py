"""Repeated word windows against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

from terroir.llm.substrings import without_repeats

SCHEMA = "doc_id long, text string, version string"


def plain(rows, window=20):
    seen, result = {}, {}
    for d, text, _ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen[key] = True
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        result[d] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return result


def test_removes_what_all_windows_show(spark):
    rng = random.Random(9)
    make = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(n)]
    shared = [make(n) for n in (19, 20, 21, 45, 200)]
    rows = [(0, None, "x"), (1, "", "x"), (2, "same " * 500, "x"), (3, " ".join(make(30000)), "x")]
    for i in range(4, 150):
        words = make(rng.randrange(0, 90))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words), "x"))
    rows += [(200 + i, rows[100][1], "x") for i in range(5)] + [(300, "SAME " * 30 + "é " * 25, "x")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = plain(rows)
    for first in (5, 10, 20):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in without_repeats(documents, first=first).collect()}
        assert found == expected


def test_nothing_repeats_and_repeated_rows(spark):
    alone = spark.createDataFrame([(1, "a b c", None)], SCHEMA)
    assert [(r.n_words, r.n_removed) for r in without_repeats(alone).collect()] == [(3, 0)]
    assert without_repeats(alone.limit(0)).count() == 0
    text = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(1, text, None), (1, text, None), (None, text, None), (None, "x", None)], SCHEMA)
    assert sorted((r.doc_id or 9, r.n_removed) for r in without_repeats(rows).collect()) == [(1, 0), (1, 0), (9, 0), (9, 40)]
