"""License labels of documents, through a positional index of rare license words.

Each notice has a key phrase that must stand word for word. A document is first
asked for the phrase's two rarest words (by the number of documents that hold
them); where both stand at the phrase's distance, the phrase itself is
compared. The rest of the notice only raises the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A license notice: its words, and the phrase within them that it can't do without."""

    label: str
    text: str
    key: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> list[str]:
        return (self.key or self.text).split()

    @property
    def key_at(self) -> int:
        """Where the key phrase starts in the notice."""
        n = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.key_words)


# In the standard file headers of the GNU licences, this stands between the name and the version.
_PUBLISHED = "license as published by the free software foundation either version"

# Short names in ``SPDX-License-Identifier:`` lines, and addresses of licence texts, as words.
_IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache-2", "gpl 3 0": "gpl-3", "gpl 2 0": "gpl-2", "lgpl 3 0": "lgpl-3", "lgpl 2 1": "lgpl-2.1",
    "agpl 3 0": "agpl-3", "mpl 2 0": "mpl-2", "bsd 3 clause": "bsd", "bsd 2 clause": "bsd", "bsl 1 0": "boost", "cc by sa": "cc-by-sa",
    "unlicense": "unlicense",
}
_ADDRESSES = {
    "apache org licenses license 2 0": "apache-2", "opensource org licenses mit": "mit", "opensource org license mit": "mit",
    "gnu org licenses gpl 3 0": "gpl-3", "gnu org licenses old licenses gpl 2 0": "gpl-2", "mozilla org mpl 2 0": "mpl-2",
    "boost org license 1 0": "boost", "creativecommons org licenses by sa": "cc-by-sa", "creativecommons org licenses by nc": "cc-by-nc",
}

NOTICES = (
    Notice("mit", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", base=True),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "obtaining a copy of this software and associated documentation files",
    ),
    Notice(
        "boost",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
        "any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl-3", "gnu lesser general public license version 3"),
    Notice("lgpl-2.1", "gnu lesser general public license version 2 1"),
    Notice("agpl-3", "gnu affero general public license version 3"),
    *(
        Notice(label, f"this program is free software you can redistribute it and or modify it under the terms of the {key} or at your option any later version", key)
        for label, key in (
            ("gpl-3", f"gnu general public {_PUBLISHED} 3 of the license"),
            ("gpl-2", f"gnu general public {_PUBLISHED} 2 of the license"),
            ("lgpl-3", f"gnu lesser general public {_PUBLISHED} 3 of the license"),
            ("lgpl-2.1", f"gnu lesser general public {_PUBLISHED} 2 1 of the license"),
            ("agpl-3", f"gnu affero general public {_PUBLISHED} 3 of the license"),
        )
    ),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice("cc-by-sa", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    *(Notice(label, f"spdx license identifier {name}") for name, label in _IDENTIFIERS.items()),
    *(Notice(label, words) for words, label in _ADDRESSES.items()),
)


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The license notices of every whole text, next to the columns of ``docs``.

    Words are runs of letters and digits (A-Z in lower case) and of characters
    beyond ASCII. Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``:
    how often the phrases of base notices occur, and where the first and the
    last start (from 0, null if none does); ``base_labels`` and ``labels``
    (distinct, sorted, joined by commas); and ``score``, the largest share of a
    found notice that is there (0 if none is). A null text counts as empty.
    """
    worded = docs.select("*", F.regexp_extract_all(
        F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0)
    ).alias("_words"))
    counts = _document_counts(worded, notices)
    anchors = [_anchors(notice, counts) for notice in notices]
    rare = sorted({word for pair in anchors for word, _ in pair})
    index = F.filter(
        F.transform("_words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda x: x["word"].isin(rare)
    )
    indexed = worded.withColumn("_index", F.when(F.arrays_overlap("_words", F.array(*map(F.lit, rare))), index))
    placed = indexed.select("*", *[_places(n, a).alias(f"_places{i}") for i, (n, a) in enumerate(zip(notices, anchors))])
    places = {i: F.col(f"_places{i}") for i in range(len(notices))}
    base = F.concat(*[places[i] for i, n in enumerate(notices) if n.base])

    def labels(chosen: list[int]) -> Column:
        named = F.array(*[F.when(F.size(places[i]) > 0, F.lit(notices[i].label)) for i in chosen])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    return placed.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in _ADDED],
        F.size("_words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        labels([i for i, n in enumerate(notices) if n.base]).alias("base_labels"),
        labels(list(places)).alias("labels"),
        F.greatest(F.lit(0.0), *[F.array_max(_shares(n, places[i])) for i, n in enumerate(notices)]).alias("score"),
    )


_ADDED = {"n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}


def _document_counts(worded: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """How many documents hold each word of the notices."""
    vocabulary = sorted({word for notice in notices for word in notice.words})
    held = F.explode(F.array_intersect("_words", F.array(*map(F.lit, vocabulary)))).alias("word")
    return {row["word"]: row["count"] for row in worded.select(held).groupBy("word").count().collect()}


def _anchors(notice: Notice, counts: dict[str, int]) -> list[tuple[str, int]]:
    """The two rarest words of the key phrase, each with its place in it."""
    rarity = {word: -math.log(counts.get(word, 0) + 1) for word in notice.key_words}
    return sorted(((w, i) for i, w in enumerate(notice.key_words)), key=lambda x: (-rarity[x[0]], x[1]))[:2]


def _places(notice: Notice, anchors: list[tuple[str, int]]) -> Column:
    """Where the key phrase starts in the document."""
    starts = [_starts(word, at) for word, at in anchors]
    together = starts[0] if len(starts) == 1 else F.array_intersect(*starts)
    phrase = F.array(*map(F.lit, notice.key_words))
    found = F.filter(
        together, lambda s: (s >= 0) & (F.slice("_words", F.greatest(s, F.lit(0)) + 1, F.lit(len(notice.key_words))) == phrase)
    )
    return F.coalesce(found, F.array().cast("array<int>"))


def _starts(word: str, at: int) -> Column:
    """Where a phrase would start whose word number ``at`` is ``word``."""
    return F.transform(F.filter("_index", lambda x: x["word"] == word), lambda x: x["at"] - at)


def _shares(notice: Notice, places: Column) -> Column:
    """For each place, the share of the notice's words that stand where they should."""
    if notice.key_words == notice.words:
        return F.transform(places, lambda _: F.lit(1.0))
    words = F.array(*[F.struct(F.lit(i - notice.key_at).alias("by"), F.lit(w).alias("word")) for i, w in enumerate(notice.words)])
    return F.transform(
        places, lambda s: F.size(F.filter(words, lambda x: F.get("_words", s + x["by"]) == x["word"])) / F.lit(float(len(notice.words)))
    )
