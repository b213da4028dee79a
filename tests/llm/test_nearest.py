from __future__ import annotations

import math

import numpy as np

from segmint.llm import nearest
from segmint.llm.nearest import Hashing, nearest_neighbours


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(3)


def test_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 64)).astype(np.float32)
    vectors[700:1000] = vectors[700]  # many copies of one vector
    table = _table(spark, [(i, v.tolist(), "own") for i, v in enumerate(vectors)])
    found = nearest_neighbours(table.where("vec_id % 50 = 0"), table).collect()
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        best = np.argsort(-cosines, kind="stable")[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(math.isclose(r["score"], cosines[r["vec_id"]], abs_tol=1e-11) for r in own)
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
        if 700 <= query < 1000:
            assert [r["vec_id"] for r in own] == best.tolist()
    assert hits >= 0.9 * 150


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], ""), (2, [2.0, 0.1], ""), (2, [2.0, 0.1], ""), (3, None, ""), (4, [0.0, 0.0], ""), (5, [nan, 1.0], ""),
            (6, [inf, 1.0], ""), (7, [1.0, None], ""), (8, [], ""), (None, [1.0, 0.0], ""), (9, [1.0, 0.0, 0.0], "")]
    table = _table(spark, rows)
    found = nearest_neighbours(table, table, 5, Hashing(directions=2, width=8.0, probes=9)).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(1, 1, 2), (2, 1, 1)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_full_buckets_are_compared_in_bounded_pieces(spark, monkeypatch):
    rng = np.random.default_rng(5)
    table = _table(spark, [(i, v.tolist(), "") for i, v in enumerate(rng.normal(size=(600, 3)))])
    few_buckets = Hashing(tables=1, directions=1, width=50.0, probes=3)
    whole = nearest_neighbours(table, table, 5, few_buckets).collect()
    compare = nearest._nearest_in_groups

    def bounded(rows, starts, k):
        sizes = np.diff([*starts, rows.num_rows])
        assert max(sizes) <= 200, f"{max(sizes)} rows in one piece"
        return compare(rows, starts, k)

    monkeypatch.setattr(nearest, "BLOCK", 60)
    monkeypatch.setattr(nearest, "_nearest_in_groups", bounded)
    assert sorted(nearest_neighbours(table, table, 5, few_buckets).collect()) == sorted(whole)
