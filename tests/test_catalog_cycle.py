"""Uploads and copy generation on one catalog, against a plain replay. All groups and texts are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from segmint.operators.catalog import CATALOG_SCHEMA
from segmint.plans import copywriting
from segmint.plans.catalog_jobs import  seed_catalog

START = datetime(2024, 3, 1, 8, tzinfo=timezone.utc)
GROUPS = [
    ("g1", ["A", "B"], "rule", "topic", None, "old copy"), ("g2", None, None, "topic", "", None),
    ("g3", ["C"], "rule", None, "text", "old copy"), (None, ["D"], "", "", "", ""),
]
UPLOADS = {
    0: [("g1", "['B', 'A']", "rule 2", None, "first", "uploaded copy"), ("g9", "[X]", "", "", "", "")],
    1: [("g1", "[Z]", "no", "no", "no", "no"), ("g1", "[Z]", "no", "no", "no", "no")],  # repeats a group
    3: [("g2", "A,B", "", "other topic", "filled", "x"), ("g3", "", "rule", "t", "text", "copy from upload, \"quoted\"")],
}
COPY_AT = 2


def _model(config):
    return lambda prompt: f"  {len(prompt)}: {prompt.splitlines()[1]} \n"


def _replayed() -> list[tuple]:
    state = [list(g) for g in GROUPS]
    for hour in range(4):
        if hour == COPY_AT:
            for g in state:
                lines = ["使用以下資訊生成文本：", f"標籤: {','.join(g[1] or [])}", f"合規要求: {g[2] or ''}", f"題目: {g[3] or ''}"]
                g[5] = _model(None)("\n".join(lines)).strip()
            continue
        upload = UPLOADS[hour]
        if len({row[0] for row in upload}) < len(upload):
            continue
        for row in upload:
            for g in state:
                if g[0] is not None and g[0] == row[0]:
                    tags = None if row[1] is None else row[1].translate(str.maketrans("", "", "[]'")).split(",")
                    if ",".join(tags or []) != ",".join(g[1] or []):
                        g[1] = tags or []
                    for i in range(2, 6):
                        if g[i] is not None and row[i] is not None:
                            g[i] = row[i]
    return [tuple(g) for g in state]


def test_equal_requests_are_asked_once_and_share_their_fate(spark, scratch_dir):
    twice = [GROUPS[0], GROUPS[0], (*GROUPS[2][:5], "own copy"), (*GROUPS[2][:5], None), GROUPS[3]]
    spark.createDataFrame(twice, CATALOG_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/data/group_catalog.parquet")
    calls = f"{scratch_dir}/calls"

    def model(config):
        def answer(prompt):
            with open(calls, "a", encoding="utf-8") as fh:
                fh.write(prompt.splitlines()[1] + "\n")
            if "C" in prompt:
                raise RuntimeError("no answer")
            return " new "

        return answer

    rows = sorted(map(tuple, copywriting.copy_batch_run(spark, f"{scratch_dir}/data", model, model_tasks=2).collect()), key=str)
    assert rows == sorted([("g1", False, "new")] * 2 + [("g3", True, "own copy"), ("g3", True, None), (None, False, "new")], key=str)
    with open(calls, encoding="utf-8") as fh:
        assert sorted(fh) == sorted(["標籤: A,B\n", "標籤: C\n", "標籤: D\n"])
