from __future__ import annotations

import random

import numpy as np
import xxhash

from segmint.llm.components import connected_components
from segmint.llm.near_duplicates import fingerprint, hamming_links, near_duplicate_groups, without_near_duplicates
from tests.llm.rows import documents, odd_texts


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ")
    for blank in "\t\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, distance):
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {v: new if r == old else r for v, r in root.items()}
    return root


def test_fingerprints_match_their_definition():
    for text in odd_texts()[:7] + ["b a b a b a b a", "x y"]:
        assert fingerprint((text or "").encode()) == _plain_fingerprint(text)


def test_links_connect_exactly_the_close_values(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for centre in list(values)[:12]:
        for _ in range(25):
            centre ^= sum(1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 4])))
            values.add(centre % 2**64)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = _groups(values, 3)
    for block in (8, 20_000):
        found = {r["node"]: r["component"] for r in connected_components(hamming_links(frame, 3, block)).collect()}
        got = {v: found.get(s, s) for v, s in zip(values, signed)}
        pairs = {(want[v], got[v]) for v in values}
        assert len(pairs) == len(set(want.values())) == len(set(got.values()))


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(7, 7), (1000, 1001), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_groups_of_odd_documents(spark):
    docs = documents(spark, odd_texts())
    rows = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    # Texts without words share fingerprint zero; copies share a group.
    assert [rows[i]["component_id"] for i in range(5)] == [0, 0, 0, 3, 3]
    assert rows[8]["component_id"] == 7 and rows[6]["component_id"] == 6
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 5, 6, 7, 9]


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b c d", "a b c d", "p q r s t"], doc_id=[4, 4, None])
    assert near_duplicate_groups(docs).count() == 3
    assert sorted(str(r["doc_id"]) for r in without_near_duplicates(docs).collect()) == ["4", "None"]
