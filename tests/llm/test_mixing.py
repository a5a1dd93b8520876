"""Source mixing: targets against repeated resharing, and totals near the targets."""

from __future__ import annotations

import random
from collections import Counter

from terroir.llm.mixing import draws, mixed_documents, mixture, output_shards

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, number int, row int"


def shared(sizes):
    """Share 150% of all words by weight; what exceeds a source's limit goes to the others, again and again."""
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, free = {}, 1.5 * sum(sizes.values()), dict(weights)
    while free:
        level = left / sum(free.values())
        full = [s for s in free if level * free[s] >= 2 * sizes[s]]
        for s in full or list(free):
            target[s] = 2.0 * sizes[s] if full else level * free[s]
            left -= target[s]
            del free[s]
    return target


def documents(spark):
    rng, rows = random.Random(4), []
    for i in range(700):
        source = rng.choice(["hot"] * 5 + ["a", "b", "é", "Z", None, "rare"])
        rows.append([i, "  ".join(f"w{i}.{k}" for k in range(rng.randrange(0, 400))), source])
    rows += [[800, None, "a"], [801, "", "void"], [802, "x " * 30000, "b"], [5, rows[5][1], rows[5][2]], [None, "no id", "a"], [None, "no id", "a"]]
    return rows, spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], SCHEMA).repartition(3)


def test_takes_words_near_the_targets(spark):
    rows, table = documents(spark)
    found = mixture(table).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((d, len((t or "").split())) for d, t, _ in rows)
    assert all(r.taken <= 2 * r.size for r in found)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    target = shared(sizes)
    source_of = {d: s for d, _, s in rows}
    taken = Counter()
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - target[source]) < 1e-6 * (1 + target[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 64 for s in sizes)
    assert sorted(map(str, mixture(table.repartition(5)).collect())) == sorted(map(str, found))


def test_mixed_texts_hold_the_words_taken(spark):
    rows, table = documents(spark)
    taken = Counter()
    for r in mixture(table).collect():
        taken[r.doc_id] += r.taken
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns
    held, whole = Counter(), {d: t for d, t, _ in rows}
    for r in mixed.collect():
        held[r.doc_id] += len(r.text.split())
        assert set(r.text.split()) <= set(whole[r.doc_id].split()) and r.n_chars == len(r.text) and r.size == "x"
    assert held == +taken
    assert mixed_documents(table.limit(0)).count() == mixture(table.limit(0)).count() == 0


def test_shards_draw_their_sources(spark):
    slots = [50000, 30000, 19999, 0, 1]
    sources = spark.createDataFrame(list(enumerate(slots)), "number int, slots long")
    drawn = {(r.shard, r.number): r.drawn for r in draws(sources, 5, 1000).collect()}
    assert {s for s, _ in drawn} == set(range(100)) and 3 not in {n for _, n in drawn}
    for n, share in ((0, 0.5), (1, 0.3), (2, 0.2)):
        counts = [drawn[s, n] for s in range(100)]
        mean, spread = 1000 * share, (1000 * share * (1 - share)) ** 0.5
        assert abs(sum(counts) / 100 - mean) < 4 * spread / 10
        deviation = (sum((c - mean) ** 2 for c in counts) / 100) ** 0.5
        assert 0.7 * spread < deviation < 1.3 * spread  # as wide as independent draws are


def test_blocks_of_the_shards_are_the_mix(spark):
    rows, table = documents(spark)
    whole = {}
    for source in {s for _, _, s in rows}:
        whole[source] = Counter(w for _, t, s in rows if s == source for w in (t or "").split())
    shards = output_shards(table, shard_slots=100).collect()
    assert len({(r.shard, r.place) for r in shards}) == len(shards) and len({r.shard for r in shards}) > 20
    held = {s: Counter() for s in whole}
    for r in shards:
        held[r.source].update(r.text.split())
    blocks = Counter((r.source, r.text) for r in shards if r.source != "b")
    assert max(blocks.values()) <= 2 and sum(len(t.split()) != 64 for _, t in blocks) <= len(whole)
    assert all(held[s][w] <= 2 * n for s in whole for w, n in whole[s].items())
    source_of, taken = {d: s for d, _, s in rows}, Counter()
    for r in mixture(table).collect():
        taken[source_of[r.doc_id]] += r.taken
        assert (r.first_shard is None) == (r.taken == 0)
    assert {s: sum(c.values()) for s, c in held.items()} == {s: taken[s] for s in held}
    assert output_shards(table.limit(0)).count() == 0
