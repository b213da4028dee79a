"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.sources.feed import read_landed_feed


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed customer feed with its fixed 77-column schema."""
    return read_landed_feed(spark, table_path(data_dir, "customer_feed"))
