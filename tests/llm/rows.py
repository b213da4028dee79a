"""Small tables for the tests; every text here is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int"


def documents(spark, texts, **columns):
    """Documents 0, 1, ... with these texts; ``fingerprint`` and ``size`` clash with names of results."""
    rows = []
    for i, text in enumerate(texts):
        value = {k: v[i] for k, v in columns.items()}
        rows.append((
            value.get("doc_id", i), text, value.get("lang"), value.get("source"), None if text is None else len(text), "own", 1,
        ))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, accented and very long texts."""
    rng = random.Random(5)
    long_text = " ".join(rng.choice(["stone", "river", "Überfall", "été", "x1", "the"]) for _ in range(30_000))
    return [None, "", "  \n\t ", "one", "one", "One  TWO\nthree\x0bfour   five", "a" * 500, long_text, long_text, "été ça 漢字 \U0001f600 b"]
