"""The rules of the quality classifier; every text here is made up."""

from __future__ import annotations

import math
import random

from segmint.llm import classifier
from segmint.llm.classifier import RuleModel, learn, score_documents
from tests.llm.rows import documents, odd_texts


def _labels(spark, values):
    return spark.createDataFrame([(i, v, "own") for i, v in values], "doc_id long, quality int, text string")


def _texts(rng: random.Random, n: int) -> list[str]:
    """Prose, then shouted text, by turns."""
    words = ["stone", "river", "the", "of", "light", "under", "a", "walk", "and", "grey"]
    prose = [" ".join(rng.choices(words, k=rng.randint(30, 80))).capitalize() + "." for _ in range(n)]
    return [t.upper().replace(" ", "!! ") if i % 2 else t for i, t in enumerate(prose)]


def test_tells_unseen_texts_apart(spark):
    texts = _texts(random.Random(2), 400)
    docs = documents(spark, texts)
    model = learn(docs, _labels(spark, [(i, 1 - i % 2) for i in range(300)]))
    assert model.rules
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)]
    assert sum(right) >= 98


def test_scores_add_up_the_weights_of_rules_that_hold(spark):
    model = RuleModel(0.5, [((("_upper", True, 0.4),), -2.0), ((("_shouts", False, 0.1), ("_length", True, 1.0)), 1.25)])
    found = {r["doc_id"]: r["score"] for r in score_documents(documents(spark, ["AAA bb", "aaa bbb", "", None]), model).collect()}
    expected = {0: 0.5 - 2 + 1.25, 1: 0.5 + 1.25, 2: 0.5, 3: 0.5}
    assert all(math.isclose(found[i], 1 / (1 + math.exp(-x))) for i, x in expected.items())


def test_reads_every_path_of_a_printed_tree():
    printed = """tree of depth 2
  If (feature 0 <= 0.25)
   Predict: 1.0
  Else (feature 0 > 0.25)
   If (feature 2 <= 1.0E-4)
    Predict: 0.0
   Else (feature 2 > 1.0E-4)
    Predict: 1.0
"""
    first, third = classifier.FIGURES[0], classifier.FIGURES[2]
    assert classifier._paths(printed) == [
        ((first, False, 0.25),), ((first, True, 0.25),),
        ((first, True, 0.25), (third, False, 1e-4)), ((first, True, 0.25), (third, True, 1e-4)),
    ]


def test_odd_texts_and_labels(spark):
    docs = documents(spark, odd_texts())
    for labels in ([], [(0, None), (1, 7), (None, 1), (99, 0)], [(3, 1), (3, 1), (4, 1)]):
        model = learn(docs, _labels(spark, labels))
        scores = [r["score"] for r in score_documents(docs, model).collect()]
        assert len(scores) == len(odd_texts()) and all(0 <= x <= 1 for x in scores)
    assert min(scores) > 0.99
    assert score_documents(docs.limit(0), model).count() == 0
