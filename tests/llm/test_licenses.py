from __future__ import annotations

import re

import pytest

from segmint.llm.licenses import NOTICES, find_licenses
from tests.llm.rows import documents, odd_texts

TEXTS = [
    "Released under the MIT License.", "under the\nmit-license; under the mit licenses", "CC BY-NC 4.0 cc by nc cc by nc",
    "Licensed under the Apache License, Version 2.0. Under the MIT license!", "mit license the under", "Under the MIT  été license",
    "This work is licensed under the GNU General Public License, version 3.",
    "to any person obtaining a copy of this software and associated documentation files", "apache license version 20", "İunder the mit license",
]
HEADER = (
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n"
    "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
)


@pytest.fixture(scope="module")
def found(spark):
    texts = TEXTS + odd_texts()
    return texts, {r["doc_id"]: r for r in find_licenses(documents(spark, texts)).collect()}


def test_base_places_match_a_plain_search(found):
    texts, rows = found
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (p, n.label) for n in NOTICES if n.base for p in range(len(words)) if words[p : p + len(n.words)] == n.words
        ]
        row = rows[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_further_notices_add_labels(found):
    _, rows = found
    assert rows[6]["labels"] == "gpl-3" and rows[6]["score"] == 1.0
    assert rows[7]["labels"] == "mit" and 0.4 < rows[7]["score"] < 0.8
    assert rows[3]["labels"] == "apache-2,mit"
    assert rows[4]["labels"] == "" and rows[4]["score"] == 0.0


def test_standard_headers_of_gnu_licenses(spark):
    kinds = {"gpl-3": ("General", 3), "gpl-2": ("General", 2), "lgpl-3": ("Lesser General", 3), "lgpl-2.1": ("Lesser General", "2.1"), "agpl-3": ("Affero General", 3)}
    rows = find_licenses(documents(spark, [HEADER.format(*k) for k in kinds.values()])).collect()
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in rows} == {i: (label, 1.0) for i, label in enumerate(kinds)}


def test_other_ways_to_name_a_license(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "see http://www.apache.org/licenses/LICENSE-2.0 for": "apache-2", "(https://www.boost.org/LICENSE_1_0.txt)": "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation": "boost",
        "Permission is hereby granted to enter the park, free of charge.": "", "a licence of any kind, an identifier, mit": "",
    }
    rows = {r["doc_id"]: r["labels"] for r in find_licenses(documents(spark, list(texts))).collect()}
    assert rows == dict(enumerate(texts.values()))


def test_empty_table(spark):
    assert find_licenses(documents(spark, [])).count() == 0
