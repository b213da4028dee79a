from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmint.llm import simple8b
from segmint.llm.packing import cut_pieces, pack, pack_documents, packing_plan
from segmint.llm.token_files import read_token_files, write_token_files
from segmint.llm.tokens import encode_documents
from tests.llm.rows import documents, odd_texts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, text, end_id):
    tokenizer = Tokenizer.from_file(_path(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_the_whole_text(spark, name):
    texts = odd_texts() + ["a   b\n\n  c    d", "it's  'S\x1c!\x1c q", "ΑΣ Σ é", "<|endoftext|> end<|endoftext|>", "a, b.<|startoftext|>c <|EndOfText|> d", "nul\x00 and  nul", "é.b,,c ", "(a) [b]!?", "TÜRKİ. İ, xİ!y i̇.", "ĮI.ı,"]
    for row in encode_documents(documents(spark, texts), _path(name), 2).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == _ids(name, texts[row["doc_id"]], 2)


def test_simple8b_round_trip():
    rng = random.Random(2)
    for n in (0, 1, 7, 1023, 1024, 1025, 5000):
        for bits in (0, 1, 5, 17, 31, 60, 64):
            values = np.array([rng.getrandbits(rng.randint(0, bits)) for _ in range(n)], dtype=np.uint64)
            assert (simple8b.decode(simple8b.encode(values)) == values).all()
    small = np.arange(100_000) % 1000
    assert len(simple8b.encode(small)) < 1.5 * len(small)


def test_token_files_keep_document_order(spark, scratch_dir):
    texts = odd_texts()
    write_token_files(documents(spark, texts), f"{scratch_dir}/files", _path(FILES[0]), 2)
    start = 0
    for i, row in enumerate(sorted(read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r["doc_id"])):
        ids = _ids(FILES[0], texts[i], 2)
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    write_token_files(documents(spark, []), f"{scratch_dir}/none", _path(FILES[0]), 2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_plan_places_every_piece_once_without_gaps():
    rng = random.Random(4)
    for capacity in (1, 10, 100, 4096):
        for kinds in (0, 1, 5, 60):
            counts = {rng.randint(1, capacity): rng.choice([1, 2, 3, 40]) for _ in range(kinds)}
            ranks, filled = {}, {}
            for length, first, end, sequence, offset in packing_plan(counts, capacity):
                ranks.setdefault(length, []).extend(range(first, end))
                for k in range(end - first):
                    filled.setdefault(sequence + k, []).append((offset, length))
            assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
            for pieces in filled.values():
                at = 0
                for offset, length in sorted(pieces):
                    assert offset == at
                    at += length
                assert at <= capacity


def test_packed_documents_hold_all_tokens(spark):
    texts = odd_texts() + ["word " * n for n in range(1, 60)] * 2
    rows = pack_documents(documents(spark, texts), _path(FILES[1]), 1, 64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(by_doc.setdefault(r["doc_id"], [])) and r["length"] == len(ids)
        by_doc[r["doc_id"]] += ids
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: _ids(FILES[1], t, 1) for i, t in enumerate(texts)}
    for pieces in by_sequence.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1


def test_repeated_rows_and_empty_tables_pack(spark):
    pieces = spark.createDataFrame([(1, 0, 3, "a")] * 5 + [(None, 0, 2, "b")], "doc_id long, piece int, length long, size string")
    packed = pack(pieces, 4).collect()
    assert len(packed) == 6 and len({(r["sequence_id"], r["offset"]) for r in packed}) == 6
    assert pack(pieces.limit(0), 4).count() == 0
    assert cut_pieces(encode_documents(documents(spark, []), _path(FILES[1]), 1), 4).count() == 0
