"""Prompts, request validation and model calls, with a made-up deterministic model."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from segmint.operators import generation
from segmint.plans import copywriting
from tests.feed_rows import groups_frame


def digest_factory(config):
    # Made up for the test: answers with the padded MD5 of the prompt.
    def answer(prompt):
        if prompt == "boom":
            raise RuntimeError("model failed")
        return " " + hashlib.md5(prompt.encode("utf-8")).hexdigest() + "\n"

    return answer


def test_prompt_text_lines(spark):
    df = spark.createDataFrame(
        [("g1", ["A", " B"], None, "主題")], "group_uuid string, tags array<string>, compliance string, prompt string"
    )
    row = generation.build_prompts(df).first()
    assert row["head_tags"] == "A, B"
    assert row["prompt_text"] == "使用以下資訊生成文本：\n標籤: A, B\n合規要求: \n題目: 主題"


def test_request_json_round_trips_non_ascii(spark):
    df = spark.createDataFrame([("g1", "文字\n\"q\"")], "group_uuid string, t string")
    req = generation.build_requests(df, "t", "系統", ["group_uuid"]).first()["request"]
    assert json.loads(req) == {
        "contents": [{"parts": [{"text": "文字\n\"q\""}], "role": "user"}],
        "system_instruction": {"parts": [{"text": "系統"}]},
    }


def test_request_check_reasons(spark):
    # Made-up requests covering each failure and a valid, escaped one.
    good = json.dumps({"contents": [{"parts": [{"text": "嗨"}], "role": "user"}, {"parts": [{"text": "x"}], "role": "model"},
                                    {"parts": [{"text": "二"}], "role": "user"}],
                       "system_instruction": {"parts": [{"text": "s1"}, {"text": "s2"}]}})
    rows = [
        (None,), ("not json",), ('{"contents": [}',), ("[1, 2]",), ('{"x": 1}',), ('{"contents": []}',),
        ('{"contents": [{"parts": [{"text": "  "}], "role": "user"}]}',),
        ('{"contents": [{"parts": [{"text": "hi"}], "role": "model"}]}',), (good,),
    ]
    got = generation.request_check(spark.createDataFrame(rows, "request string")).collect()
    assert [r["reason"] for r in got] == [
        "null", "not_json", "not_json", "not_json", "no_contents", "no_contents", "no_user_text", "no_user_text", None
    ]
    assert got[-1]["valid"] and got[-1]["user_text"] == "嗨\n二" and got[-1]["system_text"] == "s1\ns2"
    assert got[4]["system_text"] is None and got[1]["user_text"] is None


def test_generate_text_per_row_errors(spark):
    df = spark.createDataFrame([("a",), ("boom",), ("c",)], "t string")
    out = generation.generate_text(df, "t", "answer", digest_factory).collect()
    assert out[0]["answer"] == hashlib.md5(b"a").hexdigest() and out[0]["error"] is None
    assert out[1]["answer"] is None and out[1]["error"].startswith("model_error")


def test_generate_copy_for_selected_groups(spark, sf0001):
    groups = spark.read.parquet(f"{sf0001}/group_catalog.parquet")
    first = groups.select("group_uuid").orderBy("group_uuid").first()["group_uuid"]
    out = copywriting.generate_copy(spark, sf0001, digest_factory, [first, "no-such-group"])
    prompts = {r["group_uuid"]: r["prompt_text"] for r in copywriting.build_prompts(spark, sf0001).collect()}
    stored = {r["group_uuid"]: r["marketing_copy"] for r in groups.collect()}
    got = {r["group_uuid"]: r["marketing_copy"] for r in out.collect()}
    assert out.count() == groups.count()
    assert got[first] == hashlib.md5(prompts[first].encode("utf-8")).hexdigest()
    assert all(got[g] == stored[g] for g in got if g != first)


def test_generate_copy_keeps_null_fields(spark, scratch_dir):
    g = groups_frame(spark, [("g1", None)])
    staged = g.withColumn("prompt_text", generation.prompt_text()).withColumn("selected", F.lit(True))
    row = generation.generate_text(staged, "prompt_text", "marketing_copy", digest_factory, when_col="selected").first()
    assert row["marketing_copy"] == hashlib.md5("使用以下資訊生成文本：\n標籤: \n合規要求: \n題目: ".encode()).hexdigest()


def test_select_groups_by_list_or_table(spark):
    g = groups_frame(spark, [("g1", None), ("g2", None), ("g3", None)])
    assert generation.select_groups(g, []).count() == 3
    assert {r["group_uuid"] for r in generation.select_groups(g, ["g2", "zz"]).collect()} == {"g2"}
    ids = spark.createDataFrame([("g3",), ("g3",)], "group_uuid string")
    assert {r["group_uuid"] for r in generation.select_groups(g, ids).collect()} == {"g3"}


def test_each_content_element_is_judged_on_its_own(spark):
    # Made-up requests in odd shapes.
    cases = [
        ('{"contents": [{"role": "model"}, {"role": "user", "parts": "x"}, "y", {"role": "user", "parts": [{"text": "hi"}]}]}', None),
        ('{"contents": [{"role": "user", "parts": [{"text": 5}, {"text": {"a": 1}}]}]}', "no_user_text"),
        ("{'contents': [{'role': 'user', 'parts': [{'text': 'hi'}]}]}", "not_json"),
        ('{"contents": [{"role": "user", "parts": [{"text": "hi"}]}]} and more', "not_json"),
        ('{"contents": "[{\\"role\\": \\"user\\"}]"}', "no_contents"),
        ("[1]", "not_json"), ("{}", "no_contents"), (None, "null"),
    ]
    rows = generation.request_check(spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "n int, request string")).collect()
    assert {r["request"]: r["reason"] for r in rows} == dict(cases)


def test_a_failing_model_keeps_the_stored_copy(spark, sf0001):
    def factory(config):
        def fail(prompt):
            raise RuntimeError("no answer")
        return fail

    stored = {r["group_uuid"]: r["marketing_copy"] for r in spark.read.parquet(f"{sf0001}/group_catalog.parquet").collect()}
    new = {r["group_uuid"]: r["marketing_copy"] for r in copywriting.generate_copy(spark, sf0001, factory).collect()}
    assert new == stored and any(stored.values())
