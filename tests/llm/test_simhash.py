"""SimHash groups against a brute-force version over all pairs."""

from __future__ import annotations

import random

import xxhash

from terroir.llm.components import components
from terroir.llm.simhash import blocks_of, near_duplicates


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randrange(40)) for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "two words", "É accent É", "long " * 5000]
    for text in base:
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    prints = {d: plain_fingerprint(t) for d, t, _ in rows}
    assert {d: int(r.fingerprint, 16) for d, r in found.items()} == prints
    assert {d: r.component_id for d, r in found.items()} == plain_groups(prints)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    twice = near_duplicates(spark.createDataFrame([(4, "a b c d e")] * 2 + [(None, None)], schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in twice if r.doc_id) == [(4, 4), (4, 4)]
    assert len(twice) == 3


def test_every_close_pair_shares_a_block():
    rng = random.Random(1)
    masks = blocks_of(4)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), 4))
        assert any(a & m == b & m for m in masks)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(201)} | {500: 500, 501: 500}
    assert len(found) == 203
