"""A quality classifier made of readable rules.

Shallow trees are grown on simple figures of labelled texts. Each path from a
root is a rule, a conjunction of thresholds; a logistic fit with a lasso penalty
weighs the rules and drops most. What is left becomes one Spark expression, so
scoring never leaves the JVM.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.store import stored

# Rules are learned from about this many labelled texts at most, chosen by a hash of the text's id.
SAMPLE_TEXTS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002

_WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

FIGURES = ("_symbols", "_shouts", "_upper", "_digits", "_marks", "_lines", "_word_length", "_different", "_length")

# A condition: figure, whether it must be over the threshold, threshold.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Logistic weights of rules; a rule holds if all of its conditions do."""

    base: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """The chance of label 1, over the columns of ``with_figures``."""
        total = F.lit(self.base)
        for conditions, weight in self.rules:
            total += F.when(_holds(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _figures(text: Column) -> list[Column]:
    """The values of ``FIGURES`` for a text with words: shares of its characters, and means over its words."""
    chars, words = F.col("_chars"), F.col("_words")

    def share(characters: str) -> Column:
        return 1 - F.length(F.translate(text, characters, "")) / chars

    different = F.size(F.array_distinct(F.split(F.lower(text), r"[\x20\x09-\x0D]+")))
    characters = ("#*$%&|<>@^~={}[]\\_+", "!?", _UPPER, "0123456789", ".,;:", "\n")
    return [*map(share, characters), chars / words, different / words, F.log1p(words.cast("double"))]


def with_figures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the figures of every whole ``text``, all 0 for one that is null or has no word."""
    sized = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text")).withColumns(
        {"_chars": F.length("_text"), "_words": F.regexp_count("_text", F.lit(_WORD))}
    )
    values = [F.when(F.col("_words") > 0, value).otherwise(F.lit(0.0)).cast("double") for value in _figures(F.col("_text"))]
    return sized.select(*keep, *(value.alias(name) for value, name in zip(values, FIGURES, strict=True)))


def _holds(conditions: tuple[Condition, ...]) -> Column:
    held = F.lit(True)
    for name, over, threshold in conditions:
        held &= F.col(name) > threshold if over else F.col(name) <= threshold
    return held


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_texts: int = SAMPLE_TEXTS) -> RuleModel:
    """Learn rules that tell texts with ``label`` 1 from those with 0.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the label;
    other labels, null ones and those without a document are left out. Without
    both kinds of text there is nothing to tell apart, and every text scores the
    share of label 1 (one half if there are no labels).
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("_label"))
    share = min(sample_texts / max(usable.count(), 1), 1.0)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    figures = with_figures(docs.join(drawn, "doc_id"), ["_label"])
    sample = stored(figures.select("_label", array_to_vector(F.array(*FIGURES)).alias("_figures"), *FIGURES), "labelled-figures")
    counts = {row["_label"]: row["count"] for row in sample.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0.0: -20.0, 1.0: 20.0}[next(iter(counts))] if counts else 0.0, [])
    forest = RandomForestClassifier(
        labelCol="_label", featuresCol="_figures", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=11
    ).fit(sample)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree.toDebugString)})
    if not rules:
        return RuleModel(math.log(counts[1.0] / counts[0.0]), [])
    held = array_to_vector(F.array(*[_holds(rule).cast("double") for rule in rules]))
    fit = LogisticRegression(
        labelCol="_label", featuresCol="_held", elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False
    ).fit(sample.select("_label", held.alias("_held")))
    return RuleModel(fit.intercept, [(rule, float(weight)) for rule, weight in zip(rules, fit.coefficients) if weight])


def _paths(printed: str) -> list[tuple[Condition, ...]]:
    """Every path from the root of a printed tree, as sorted conditions."""
    found, path = [], []
    for line in printed.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if test:
            indent, feature, sign, threshold = test.groups()
            del path[len(indent) - 2 :]
            path += [None] * (len(indent) - 2 - len(path)) + [(FIGURES[int(feature)], sign == ">", float(threshold))]
            found.append(tuple(sorted(c for c in path if c)))
    return found


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher means label 1 is likelier) of every row; a null text counts as empty."""
    return with_figures(docs, ["doc_id"]).select("doc_id", model.score().alias("score"))
