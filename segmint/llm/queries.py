"""Entry points over a data folder: each runs one operator on a whole table and returns its figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import classifier, language, licenses, mixing, near_duplicates, nearest, packing, quality, repeats, secrets, token_files
from segmint.llm import conversations as repair
from segmint.llm.store import stored
from segmint.llm.tokens import encode_documents
from segmint.sources.store import new_run_dir
from segmint.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, for a recall check of the index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, 5)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or quotes, to keep or drop it by its terms."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold of each document."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), 2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labels; the rest measures accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what is left."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials found in each document, by kind and place."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan_with_ledger(docs.select(F.col("doc_id").alias("path"), "text"), secrets.ledger_path(spark))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = ("assign", "access", "hex")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        F.col("path").alias("doc_id"), *counts,
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.cut_pieces(encode_documents(docs, _tokenizer("word_bpe_49k.json"), 1), 4096)
    digests = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "piece-digests")
    return packing.pack(digests, 4096)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of each document and whether it is worth keeping."""
    judged = quality.judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *(f"_quality.{c}" for c in (*quality.COUNTS, "base_failed", "kept")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mixing.with_copies(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document looks, learned from two thirds of the labels; the rest measures accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = classifier.learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return classifier.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every ``conv_id`` of ``conversations``, also of those without turns."""
    turns = stored(turns.select("conv_id", "turn", "role", "text"), "turns")
    audits = stored(repair.audit_conversations(turns), "audits")
    digests = repair.digest_conversations(repair.repair_conversations(turns, audits))
    everyone = conversations.select("conv_id").distinct()
    found = everyone.join(audits.withColumnRenamed("conv_id", "_a"), F.col("conv_id").eqNullSafe(F.col("_a")), "left").join(
        digests.withColumnRenamed("conv_id", "_d"), F.col("conv_id").eqNullSafe(F.col("_d")), "left"
    )
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
