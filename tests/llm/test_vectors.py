"""Exact top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from terroir.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, score string, part string"


@pytest.mark.parametrize("part_rows", [8192, 60])
def test_finds_the_best_of_all(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 8))
    rows = {i: (centres[i % 5] + rng.normal(size=8) * 0.2).astype("f4") * rng.choice([0.5, 1, 3]) for i in range(1500)}
    rows |= {i: rows[50] for i in range(1500, 1900)} | {2000: np.zeros(8, "f4")}
    odd = [(3000, None), (3050, []), (3100, [1.0, None] * 4), (3150, [float("nan")] * 8), (3200, [float("inf")] * 8), (None, [9.0] * 8), (3250, [9.0])]
    table = spark.createDataFrame([(i, v.tolist(), "x", "y") for i, v in rows.items()] + [(*r, "x", "y") for r in odd + [(7, rows[7].tolist())]], SCHEMA)
    found = {}
    for r in vectors.top_k(table).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(v.astype(float) * 256) for i, v in rows.items()}
    ids = np.array(sorted(whole))
    values = np.array([whole[i] for i in ids])
    for query in [i for i in whole if i % 50 == 0]:
        scores = values @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert sorted(found.pop(query)) == [(n, ids[i], scores[i]) for n, i in enumerate(order, 1)]
    assert not found


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], "", ""), (1, [1.0, 0.0], "", "")], SCHEMA)
    assert [tuple(r) for r in vectors.top_k(table).collect()] == [(0, 1, 1, 65536)]
    assert vectors.top_k(table.limit(1)).count() == vectors.top_k(table.limit(0)).count() == 0


def test_each_length_is_searched_on_its_own(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (50, [1.0] * 3), (51, [2.0] * 3), (100, [1.0] * 9)]
    found = vectors.top_k(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 3 * 65536), (0, 2, 1, 65536), (50, 1, 51, 6 * 65536)]
