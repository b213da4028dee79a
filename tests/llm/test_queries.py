"""The figures of each entry point against plain versions, on a small corpus made up here."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from segmint.llm import queries
from tests.llm.rows import documents, odd_texts

HEX = "0123456789abcdef" * 2
SHARED = "A passage that stands in two documents, word for word, and is longer than fifty bytes."
TEXTS = [
    *odd_texts(), f"start {SHARED} end", f"{SHARED} and password: abcdefgh1 or {HEX}", f'token="{HEX}" AKIA{"A1" * 8}', "short token: abc",
    "the cat sat on the mat by the door of the house", "The cat sat on the mat by the door of the house", "Under the MIT License. under the mit license",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    sources = [("b", "a", None)[i % 3] for i in range(len(TEXTS))]
    documents(spark, TEXTS, doc_id=[3 * i for i in range(len(TEXTS))], source=sources, lang=["en"] * len(TEXTS)).write.parquet(f"{path}/documents.parquet")
    return path


def _rows(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert sorted(rows) == [3 * i for i in range(len(TEXTS))]
    return [rows[3 * i] for i in range(len(TEXTS))]


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _ids(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_token_file_index(spark, folder):
    start = 0
    for text, row in zip(TEXTS, _rows(queries.token_file_index(spark, folder))):
        ids = [*_ids("byte_bpe_50k.json", text), 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), _crc(ids))
        start += len(ids)


def test_packed_documents(spark, folder):
    rows = sorted(queries.packed_documents(spark, folder).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    expected = []
    for i, text in enumerate(TEXTS):
        ids = [*_ids("word_bpe_49k.json", text), 1]
        expected += [(3 * i, p, s, len(ids[s : s + 4096]), _crc(ids[s : s + 4096])) for p, s in enumerate(range(0, len(ids), 4096))]
    assert [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows] == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def test_near_duplicate_documents(spark, folder):
    prints = []
    for text in TEXTS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = _rows(queries.near_duplicate_documents(spark, folder))
    assert [(r["fingerprint"], r["component_id"]) for r in rows] == [(f"{p:016x}", 3 * c) for p, c in zip(prints, component)]


def test_repeated_passages(spark, folder):
    seen: set[bytes] = set()
    for text, row in zip(TEXTS, _rows(queries.repeated_passages(spark, folder))):
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, int)
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + 50] = 1
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected = (len(data), len(data) - len(kept), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == expected


def test_document_secrets(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for text, row in zip(TEXTS, _rows(queries.document_secrets(spark, folder))):
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))
        assert [row[f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(f[2] == k for f in found) for k in ("assign", "access", "hex")]


def test_source_mix_and_languages(spark, folder):
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    rows = _rows(queries.source_mix(spark, folder))
    for i, row in enumerate(rows):
        assert (row["size"], row["source_size"]) == (sizes[i], sum(sizes[i % 3 :: 3]))
        assert row["taken"] in (0, sizes[i], 2 * sizes[i])
    assert rows == _rows(queries.source_mix(spark, folder))
    for i, row in enumerate(_rows(queries.document_languages(spark, folder))):
        assert row["held_out"] == (zlib.crc32(str(3 * i).encode()) % 5 == 0)
        assert row["lang_pred"] == ("en" if re.search(r"[^\W\d_]", TEXTS[i] or "") else "und")
