from __future__ import annotations

import math

from segmint.llm.mixing import mix_sources, source_targets, with_copies
from tests.llm.rows import documents, odd_texts


def _plain_targets(sizes, weights=(3, 1, 2), total_share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = total_share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    for sizes in ({"a": 10, "b": 1000, "é": 50, None: 300}, {"a": 5}, {"z": 9, "": 9, "m": 9, "b": 0}, {None: 1, "big": 10_000, "c": 10}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"), (3, 1, 2), 1.5, 2.0).collect()
        want = _plain_targets(sizes)
        assert len(rows) == len(sizes)
        assert all(math.isclose(r["target"], want[r["source"]], rel_tol=1e-9, abs_tol=1e-9) for r in rows)


def test_sources_come_near_their_targets(spark):
    texts = [f"word{i} " * (1 + i % 7) for i in range(6000)]
    docs = documents(spark, texts, source=["hot" if i % 3 else "cold" if i % 2 else None for i in range(6000)])
    first = with_copies(docs).collect()
    taken, target = {}, {}
    for r in first:
        assert r["_copies"] in (0, 1, 2)
        taken[r["source"]] = taken.get(r["source"], 0) + r["_copies"] * r["_size"]
        target[r["source"]] = r["_target"]
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
    again = {r["doc_id"]: r["_copies"] for r in with_copies(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["_copies"] for r in first}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(again.values())


def test_odd_rows(spark):
    assert with_copies(documents(spark, odd_texts())).count() == 10
    assert mix_sources(documents(spark, [None, ""])).count() == 0
    assert with_copies(documents(spark, [])).count() == 0
