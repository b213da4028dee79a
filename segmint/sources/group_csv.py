"""Reader of uploaded group catalog CSV files.

An upload binds six text columns by position, skipping the header, and its
tag list text is parsed into an array (see ``parse_tag_list``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.functions.columns import parse_tag_list
from segmint.sources.csv_files import read_csv

GROUP_CSV_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType(), True)
        for c in ["group_uuid", "tags", "compliance", "prompt", "description", "marketing_copy"]
    ]
)


def read_group_csv(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded group rows with ``tags`` parsed into an array; texts may hold line breaks, and a malformed row fails the read."""
    return read_csv(spark, path, GROUP_CSV_SCHEMA, multiLine=True).withColumn("tags", parse_tag_list("tags"))
