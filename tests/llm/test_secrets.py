from __future__ import annotations

import random
import string
import time

import pytest

from segmint.llm.secrets import _replaced, find_secrets, scan_versions, without_secrets
from tests.llm.rows import documents, odd_texts

# Made-up credentials in the shapes of real ones.
KEY = "AKIA" + "Q" * 16
HEX = "0f" * 20


def test_matches_follow_the_rules():
    assert find_secrets(f'é token = "{HEX}"') == [("assign", 2, 51), ("hex", 11, 51)]
    assert find_secrets(f"x{KEY}y AKIAQQQQ") == [("access", 1, 21)]
    # A match that is too short still uses up its text.
    assert find_secrets("secret: token: abcdefgh") == []
    assert find_secrets("PassWord=abcdefgh Api-Key=abcdefgh API_KEY=abcdefgh") == [("assign", 0, 17), ("assign", 35, 51)]
    assert find_secrets("ſecret=abcdefgh") == []
    assert find_secrets("-----BEGIN RSA PRIVATE KEY-----\nabc\n-----END RSA PRIVATE KEY-----")[0][0] == "private_key"


def _made_up_key(lines=5):
    """Lines in the shape of a key's body, drawn at random for the test."""
    rng = random.Random(9)
    return ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(lines)] + ["Qx7Zk9=="]


# Made-up private keys: as a file, in JSON, encrypted, for PGP, quoted, in source code and on one line.
@pytest.mark.parametrize("closed", [True, False])
@pytest.mark.parametrize(
    ("kind", "headers", "line_end"),
    [
        ("RSA PRIVATE KEY", [], "\n"), ("PRIVATE KEY", [], "\\n"), ("PRIVATE KEY", [], "\\\\n"), ("PRIVATE KEY", [], "\r\n"),
        ("RSA PRIVATE KEY", ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""], "\n"),
        ("RSA PRIVATE KEY", ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""], "\\n"),
        ("RSA PRIVATE KEY", ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""], " "),
        ("PGP PRIVATE KEY BLOCK", ["Version: Some Tool v2.0 (any)", "Comment: made up, for a test", ""], "\n"),
        ("OPENSSH PRIVATE KEY", [], "\n> "), ("EC PRIVATE KEY", [], '\\n"\n    "'), ("PRIVATE KEY", [], " "),
    ],
)
def test_no_part_of_a_private_key_is_left(kind, headers, line_end, closed):
    body = _made_up_key()
    lines = [f"-----BEGIN {kind}-----", *headers, *body, *([f"-----END {kind}-----"] if closed else [])]
    text = f'before "{line_end.join(lines)}", "client_email": "someone"'
    start, end = next((s, e) for k, s, e in find_secrets(text) if k == "private_key")
    left = text[:start] + text[end:]
    assert left.startswith('before "') and left.endswith('", "client_email": "someone"')
    assert not any(line in left for line in [*body, *filter(None, headers)]) and "-----" not in left


def test_text_about_private_keys_stays():
    text = "The line -----BEGIN PRIVATE KEY----- comes first. Then, after the body, -----END PRIVATE KEY----- follows."
    assert find_secrets(text) == [("private_key", 9, 36)]


def test_each_content_is_scanned_once(spark):
    versions = spark.createDataFrame(
        [("a", KEY), ("b", KEY), ("b", "clean"), ("b", "clean"), ("c", None)], "path string, text string"
    )
    found, ledger = scan_versions(versions)
    assert sorted((r["path"], len(r["spans"])) for r in found.collect()) == [("a", 1), ("b", 0), ("b", 0), ("b", 1), ("c", 0)]
    assert ledger.count() == 3
    more = versions.union(spark.createDataFrame([("d", KEY), ("d", f"new {KEY}")], versions.schema))
    found, new = scan_versions(more, ledger)
    assert new.count() == 1
    assert sum(len(r["spans"]) for r in found.collect()) == 4


def test_secrets_leave_the_documents(spark, scratch_dir):
    texts = [f'say token = "{HEX}" end', "clean", *odd_texts()]
    docs = documents(spark, texts)
    cleaned = without_secrets(docs, f"{scratch_dir}/ledger")
    assert cleaned.columns == docs.columns
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert rows[0]["text"] == 'say [secret]" end' and rows[0]["n_chars"] == len(rows[0]["text"])
    # Five hundred letters a are a run of hexadecimal digits.
    assert [rows[i]["text"] for i in range(1, len(texts))] == ["[secret]" if t == "a" * 500 else t for t in texts[1:]]
    assert without_secrets(documents(spark, []), f"{scratch_dir}/ledger").count() == 0


def test_whole_passwords_and_keys_of_other_services_are_found():
    # All made up for the test.
    for text, secret in [
        ('password = "abcd1234!xyz#Q"', "abcd1234!xyz#Q"), ("passwd: hunter2!hunter2?", "hunter2!hunter2?"),
        ("see postgres://app:s3cr-t!@db.example/x", "s3cr-t!"), ("key AIza" + "Sy0_" * 8 + "abc.", "AIza" + "Sy0_" * 8 + "abc"),
        ("use sk_live_" + "4eC39HqL" * 3, "sk_live_" + "4eC39HqL" * 3),
    ]:
        assert secret not in _replaced(text, [(s, e) for _, s, e in find_secrets(text)], "[secret]")
    for clean in ["a token: caractéristique", "the password: something", "see https://a.example/x:y@z", "secret = été"]:
        assert all(kind == "assign" for kind, *_ in find_secrets(clean))


def test_very_many_secrets_take_seconds():
    text = f"x token={HEX} " * 100_000
    began = time.monotonic()
    left = _replaced(text, [(s, e) for _, s, e in find_secrets(text)], "-")
    assert left == "x - " * 100_000 and time.monotonic() - began < 20


def test_a_second_run_scans_new_contents_only(spark, scratch_dir):
    docs = documents(spark, [f"token={HEX}", "clean", None]).withColumnRenamed("fingerprint", "_spans").withColumnRenamed("size", "_found_in")
    first = without_secrets(docs, f"{scratch_dir}/ledger").collect()
    assert {r["doc_id"]: (r["text"], r["_spans"], r["_found_in"]) for r in first} == {0: ("[secret]", "own", 1), 1: ("clean", "own", 1), 2: (None, "own", 1)}
    assert spark.read.parquet(f"{scratch_dir}/ledger").count() == 3
    more = docs.unionByName(docs.where("doc_id = 0").selectExpr("7 AS doc_id", "concat(text, ' new') AS text", "lang", "source", "n_chars", "_spans", "_found_in"))
    again = without_secrets(more, f"{scratch_dir}/ledger").collect()
    assert {r["doc_id"]: r["text"] for r in again} == {0: "[secret]", 1: "clean", 2: None, 7: "[secret] new"}
    assert spark.read.parquet(f"{scratch_dir}/ledger").count() == 4
