"""Marketing copy generation through a caller-supplied text model.

Prompts and JSON requests are built with built-in column functions. Only
the model call itself runs in Python: ``mapInPandas`` hands each task Arrow
batches, the model is created once per task, and every row reports its own
error instead of failing the job. Results should be written before they are
joined or reused, so that Spark never calls the model twice for a row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.columns import head_tags, trim_unicode

# Model calls run in Python workers; shipping this module by value lets them
# run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The prompt template, in Traditional Chinese: "Generate text from the
# following information:", "Tags:", "Compliance requirements:", "Topic:".
PROMPT_HEADER = "使用以下資訊生成文本："
PROMPT_TAGS = "標籤: "
PROMPT_COMPLIANCE = "合規要求: "
PROMPT_TOPIC = "題目: "
# System instruction of copy requests: "You are a bank marketing copywriter".
COPY_SYSTEM_TEXT = "你是一位銀行行銷文案人員"


@dataclass(frozen=True)
class GenerationConfig:
    """Sampling settings handed to the model factory."""

    temperature: float = 0.5
    max_output_tokens: int = 1024
    top_k: int = 40
    top_p: float = 0.5


# A model factory builds, once per task, a callable from prompt text to answer text.
ModelFactory = Callable[[GenerationConfig], Callable[[str], str]]


def prompt_text(tags: Column | str = "tags", compliance: Column | str = "compliance",
                prompt: Column | str = "prompt") -> Column:
    """Four lines joined by newlines; NULL compliance or topic render as ``''``."""
    c = F.col(compliance) if isinstance(compliance, str) else compliance
    p = F.col(prompt) if isinstance(prompt, str) else prompt
    return F.concat_ws(
        "\n",
        F.lit(PROMPT_HEADER),
        F.concat(F.lit(PROMPT_TAGS), head_tags(tags, 10)),
        F.concat(F.lit(PROMPT_COMPLIANCE), F.coalesce(c, F.lit(""))),
        F.concat(F.lit(PROMPT_TOPIC), F.coalesce(p, F.lit(""))),
    )


def build_prompts(groups: DataFrame) -> DataFrame:
    """``group_uuid, head_tags, prompt_text`` for every catalog row."""
    return groups.select("group_uuid", head_tags("tags", 10).alias("head_tags"), prompt_text().alias("prompt_text"))


def select_groups(groups: DataFrame, group_ids: list[str] | DataFrame | None) -> DataFrame:
    """Catalog rows to generate copy for: all when ``group_ids`` is empty or None.

    A list filters with ``isin``; a DataFrame of ids (column ``group_uuid``)
    filters with a semi join, so a long id list never passes through the driver.
    """
    if group_ids is None:
        return groups
    if isinstance(group_ids, DataFrame):
        return groups.join(group_ids.select("group_uuid").distinct(), "group_uuid", "left_semi")
    if not group_ids:
        return groups
    return groups.filter(F.col("group_uuid").isin(list(group_ids)))


def request_json(text: Column, system_text: str) -> Column:
    """One model request: the text as a user turn plus a system instruction."""
    contents = F.array(
        F.struct(
            F.array(F.struct(text.alias("text"))).alias("parts"),
            F.lit("user").alias("role"),
        )
    )
    system = F.struct(F.array(F.struct(F.lit(system_text).alias("text"))).alias("parts"))
    return F.to_json(F.struct(contents.alias("contents"), system.alias("system_instruction")))


def build_requests(df: DataFrame, text_col: str, system_text: str, keep: list[str]) -> DataFrame:
    """Wrap each row's text and the system instruction as a JSON ``request``."""
    return df.select(*keep, request_json(F.col(text_col), system_text).alias("request"))


def _string_at(value: Column, path: str) -> Column:
    """The string at a path of a JSON value; NULL for anything else, numbers included."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def _part_texts(value: Column) -> Column:
    """The texts of a turn's parts, in order; parts without a string text are left out."""
    parts = F.coalesce(F.try_variant_get(value, "$.parts", "array<variant>"), F.array().cast("array<variant>"))
    return F.array_compact(F.transform(parts, lambda p: _string_at(p, "$.text")))


def request_check(requests: DataFrame) -> DataFrame:
    """Validate each request; ``reason`` names the first failing test, NULL when valid.

    Tests, in order: ``null`` (no request), ``not_json`` (not a JSON object),
    ``no_contents`` (contents missing, not an array, or empty),
    ``no_user_text`` (no user turn with a non-blank text part). Each element of
    the contents is judged on its own, so an odd one doesn't spoil the others.
    """
    req = F.col("request")
    # Text after the closing brace is ignored at the top, but not inside another object.
    wrapped = F.try_parse_json(F.concat(F.lit('{"request":'), req, F.lit(',"end":0}')))
    whole = F.size(F.try_variant_get(wrapped, "$", "map<string,variant>")) == 2
    json = F.try_variant_get(wrapped, "$.request", "variant")
    parsed = requests.select("request", F.when(whole & F.schema_of_variant(json).startswith("OBJECT"), json).alias("_json"))
    contents = F.try_variant_get("_json", "$.contents", "array<variant>")
    turns = F.filter(contents, lambda t: F.coalesce(_string_at(t, "$.role") == "user", F.lit(False)))
    user_texts = F.flatten(F.transform(turns, _part_texts))
    has_user_text = F.exists(user_texts, lambda s: F.length(trim_unicode(s)) > 0)
    reason = (
        F.when(req.isNull(), F.lit("null"))
        .when(F.col("_json").isNull(), F.lit("not_json"))
        .when(F.coalesce(F.size(contents), F.lit(0)) <= 0, F.lit("no_contents"))
        .when(~F.coalesce(has_user_text, F.lit(False)), F.lit("no_user_text"))
    )
    system = F.try_variant_get("_json", "$.system_instruction", "variant")
    system_text = F.when(
        F.try_variant_get(system, "$.parts", "array<variant>").isNotNull(), F.array_join(_part_texts(system), "\n")
    )
    return parsed.select(
        "request", reason.isNull().alias("valid"), reason.alias("reason"),
        F.array_join(user_texts, "\n").alias("user_text"), system_text.alias("system_text"),
    )


def request_dedup(checked: DataFrame) -> DataFrame:
    """Copies of each distinct valid (user_text, system_text) pair."""
    return checked.filter(F.col("valid")).groupBy("user_text", "system_text").agg(
        F.count(F.lit(1)).alias("copies")
    )


def generate_text(
    df: DataFrame,
    text_col: str,
    out_col: str,
    model_factory: ModelFactory,
    config: GenerationConfig = GenerationConfig(),
    when_col: str | None = None,
    error_col: str = "error",
) -> DataFrame:
    """Call the model on ``text_col`` for every row (or where ``when_col`` is true).

    The answer, with leading and trailing white space removed, lands in
    ``out_col``; a row whose call fails gets NULL there and the message in
    ``error_col``. Rows not selected keep their ``out_col`` value.
    """
    in_schema = df.schema
    fields = [f for f in in_schema.fields if f.name not in (out_col, error_col)]
    out_schema = T.StructType(
        fields + [T.StructField(out_col, T.StringType(), True), T.StructField(error_col, T.StringType(), True)]
    )
    keep_existing = out_col in in_schema.names
    names = [f.name for f in fields]

    def call_batches(batches):
        model = model_factory(config)
        for pdf in batches:
            answers, errors = [], []
            texts = pdf[text_col].tolist()
            chosen = pdf[when_col].tolist() if when_col is not None else [True] * len(texts)
            previous = pdf[out_col].tolist() if keep_existing else [None] * len(texts)
            for text, pick, prev in zip(texts, chosen, previous):
                if not pick:
                    answers.append(prev)
                    errors.append(None)
                    continue
                try:
                    answer = model(text)
                    answers.append(None if answer is None else str(answer).strip())
                    errors.append(None)
                except Exception as exc:  # one failing row must not fail the job
                    answers.append(None)
                    errors.append(f"model_error: {type(exc).__name__}: {exc}")
            out = pdf[names].copy()
            out[out_col] = answers
            out[error_col] = errors
            yield out

    return df.mapInPandas(call_batches, out_schema)


def answer_requests(
    requests: DataFrame, model_factory: ModelFactory, config: GenerationConfig = GenerationConfig(), model_tasks: int = 8
) -> DataFrame:
    """``(request, response, error)`` for each distinct request, so that equal ones are asked once and answered alike.

    ``error`` is why an invalid request was not asked, or what the model raised. The model is called in
    ``model_tasks`` tasks, however small the table. Write the result before joining it back to the requests.
    """
    checked = request_check(requests.select("request").distinct()).repartition(model_tasks)
    answered = generate_text(checked, "user_text", "response", model_factory, config, when_col="valid", error_col="model_error")
    return answered.select("request", "response", F.coalesce("reason", "model_error").alias("error"))
