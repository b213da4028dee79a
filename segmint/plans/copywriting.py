"""Entry points for prompts, model requests and marketing copy.

Jobs that call a model take a model factory from the caller; their results
are written as a new table version before anything reads them back, so each
row is generated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import generation
from segmint.operators.catalog import CATALOG_COLUMNS, CATALOG_SCHEMA
from segmint.operators.generation import COPY_SYSTEM_TEXT, GenerationConfig, ModelFactory
from segmint.sources.store import VersionedTable, new_run_dir
from segmint.sources.tables import read_table


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text-model prompt of every catalog group."""
    return generation.build_prompts(read_table(spark, data_dir, "group_catalog"))


REQUEST_TABLE_SCHEMA = T.StructType([T.StructField("group_uuid", T.StringType()), T.StructField("request", T.StringType())])


def build_copy_requests(spark: SparkSession, data_dir: str, system_text: str = COPY_SYSTEM_TEXT) -> DataFrame:
    """One JSON model request per catalog group, appended to a request table."""
    prompts = build_prompts(spark, data_dir)
    requests = generation.build_requests(prompts, "prompt_text", system_text, ["group_uuid"])
    path = f"{new_run_dir(spark, 'copy_requests')}/requests"
    requests.write.mode("append").parquet(path)
    return spark.read.schema(REQUEST_TABLE_SCHEMA).parquet(path)


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("request", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("user_text", T.StringType()),
        T.StructField("system_text", T.StringType()),
    ]
)


def request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its validity; invalid ones are also written to a quarantine table."""
    checked = generation.request_check(read_table(spark, data_dir, "copy_requests"))
    root = new_run_dir(spark, "request_check")
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    stored = spark.read.schema(CHECK_SCHEMA).parquet(f"{root}/checked")
    stored.filter(~F.col("valid")).write.mode("append").parquet(f"{root}/quarantine")
    return stored


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated valid requests by content, so each is answered once."""
    return generation.request_dedup(generation.request_check(read_table(spark, data_dir, "copy_requests")))


def generate_copy(
    spark: SparkSession,
    data_dir: str,
    model_factory: ModelFactory,
    group_ids: list[str] | None = None,
    config: GenerationConfig = GenerationConfig(),
    model_tasks: int = 8,
) -> DataFrame:
    """Fresh marketing copy for every catalog row, or only for ``group_ids``, written as a new version of a catalog."""
    groups = read_table(spark, data_dir, "group_catalog").select(*CATALOG_COLUMNS)
    root = new_run_dir(spark, "generate_copy")
    table = VersionedTable(spark, f"{root}/catalog", CATALOG_SCHEMA)
    return write_copy(table, groups, f"{root}/answers", model_factory, group_ids, config, model_tasks)


def write_copy(
    table: VersionedTable,
    groups: DataFrame,
    answers_path: str,
    model_factory: ModelFactory,
    group_ids: list[str] | None = None,
    config: GenerationConfig = GenerationConfig(),
    model_tasks: int = 8,
) -> DataFrame:
    """Write ``groups`` with fresh marketing copy as the next version of ``table``.

    An empty or missing list of ids means all groups; ids matching no row are
    ignored. The model is called once per selected row, in
    ``model_tasks`` tasks at most; a row whose call fails keeps its stored copy,
    and the error stays in the table at ``answers_path``.
    """
    selected = F.lit(True) if not group_ids else F.coalesce(F.col("group_uuid").isin(list(group_ids)), F.lit(False))
    staged = groups.withColumn("prompt_text", generation.prompt_text()).withColumn("selected", selected)
    generated = generation.generate_text(
        staged.repartition(model_tasks), "prompt_text", "answer", model_factory, config, when_col="selected"
    )
    generated.write.parquet(answers_path)
    answers = table.spark.read.schema(generated.schema).parquet(answers_path)
    fresh = F.when(F.col("selected") & F.col("error").isNull(), F.col("answer")).otherwise(F.col("marketing_copy"))
    table.write(answers.withColumn("marketing_copy", fresh).select(*CATALOG_COLUMNS))
    return table.read()


def copy_batch_run(
    spark: SparkSession, data_dir: str, model_factory: ModelFactory, config: GenerationConfig = GenerationConfig(), model_tasks: int = 8
) -> DataFrame:
    """Fresh copy for all groups through a request table: ``group_uuid``, ``failed`` and the resulting ``marketing_copy``.

    The requests are appended to a request table, each distinct one is answered once into a response table,
    and the catalog is written as a new version in which groups whose request failed keep their stored copy.
    """
    root = new_run_dir(spark, "copy_batch")
    groups = read_table(spark, data_dir, "group_catalog").select(*CATALOG_COLUMNS)
    asking = groups.withColumn("request", generation.request_json(generation.prompt_text(), COPY_SYSTEM_TEXT))
    asking.select("group_uuid", "request").write.mode("append").parquet(f"{root}/requests")
    requests = spark.read.schema(REQUEST_TABLE_SCHEMA).parquet(f"{root}/requests")
    generation.answer_requests(requests, model_factory, config, model_tasks).write.parquet(f"{root}/responses")
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{root}/responses")
    failed = F.col("error").isNotNull()
    answered = asking.join(responses, "request", "left").select(
        *CATALOG_COLUMNS[:-1], F.when(failed, F.col("marketing_copy")).otherwise(F.col("response")).alias("marketing_copy"), failed.alias("failed")
    )
    answered.write.parquet(f"{root}/answered")
    result = spark.read.parquet(f"{root}/answered")
    VersionedTable(spark, f"{root}/catalog", CATALOG_SCHEMA).write(result.select(*CATALOG_COLUMNS))
    return result.select("group_uuid", "failed", "marketing_copy")


RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def batch_predict(
    spark: SparkSession, data_dir: str, model_factory: ModelFactory, config: GenerationConfig = GenerationConfig(), model_tasks: int = 8
) -> DataFrame:
    """A response for every request row: the model's answer, or the reason it was not asked. Equal requests share an answer."""
    requests = read_table(spark, data_dir, "copy_requests").select("request")
    root = new_run_dir(spark, "batch_predict")
    generation.answer_requests(requests, model_factory, config, model_tasks).write.parquet(f"{root}/answers")
    answers = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{root}/answers").withColumnRenamed("request", "answered")
    out = requests.join(answers, F.col("request").eqNullSafe(F.col("answered")), "left").drop("answered")
    out.write.parquet(f"{root}/responses")
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{root}/responses")
