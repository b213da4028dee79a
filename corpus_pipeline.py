"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from segmint.llm.mixing import mix_sources
from segmint.llm.near_duplicates import without_near_duplicates
from segmint.llm.packing import pack_documents
from segmint.llm.quality import keep_good
from segmint.llm.secrets import ledger_path, without_secrets
from segmint.llm.store import stored
from segmint.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=3)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return without_secrets(docs, ledger_path(spark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret scan", blank_out_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
