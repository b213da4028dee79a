from __future__ import annotations

import math

import numpy as np

from segmint.llm import hard_negatives
from segmint.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, is_anchor):
    """Every anchor against every row, in plain Python."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, av, al in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(av, v, strict=True)), i, label) for i, v, label in usable if i != a)
        for p, pid, _ in [s for s in scored if s[2] == al][:5]:
            fit = [(i, -n) for n, i, label in scored if label != al and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(a, pid, rank, i, -p, n) for rank, (i, n) in enumerate(fit, 1)]
    return out


def _check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(table.where("vec_id % 10 = 0"), table)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(_plain(rows, lambda i: i % 10 == 0))


def test_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 12)
    rng = np.random.default_rng(4)
    vectors = rng.normal(0.1, 0.3, size=(400, 8)).astype(np.float32)
    vectors[100:180] = vectors[100]  # many copies, so scores tie
    _check(spark, [(i, v.tolist(), int(label), "own") for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 4, 400)))])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0, 0.9], 1, ""), (2, [0.5, 0.5], 2, ""), (3, None, 2, ""), (4, [nan, 1.0], 2, ""),
            (5, [inf, 1.0], 2, ""), (6, [None, 1.0], 2, ""), (7, [0.4, 0.4], None, ""), (None, [0.4, 0.4], 2, ""),
            (10, [0.0, 0.0], 3, ""), (11, [0.0, 0.0], 3, ""), (20, [-1.0, 0.0], 4, ""), (21, [1.0, 0.0], 4, ""),
            (30, [3e30, 1.0], 5, ""), (31, [-1.0, 1.0], 5, "")]
    _check(spark, [r for r in rows if r[0] not in (30, 31)])
    table = spark.createDataFrame([*rows, *rows, (40, [1.0], 1, "")], SCHEMA)
    assert mine_hard_negatives(table, table).where("anchor_id = 0 AND negative_id = 2").count() == 1
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
