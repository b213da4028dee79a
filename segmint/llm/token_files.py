"""Token files: the ids of a corpus in document order, packed by Simple-8b.

The files are Parquet, so that Spark commits them as a whole, on any store, and
a task that is run again leaves no second copy. Their rows are chunks of
consecutive documents: ``shard`` (in ``doc_id`` order over all files), ``chunk``
(in order within the shard), ``n_before`` (ids of the shard's earlier chunks),
``n_ids``, the documents' ``doc_ids`` and ``lengths``, and ``stream``: all their
ids in one packed stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from segmint.llm import simple8b
from segmint.llm.tokens import encode_batches

SCHEMA = "shard int, chunk int, n_before long, n_ids long, doc_ids array<long>, lengths array<long>, stream binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, close it with ``end_id`` and write the ids in ``doc_id`` order.

    A null or empty text is its end id alone. Rows without a ``doc_id`` come
    first; repeated ids stay, in the order of their texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for chunk, batch in enumerate(encode_batches(batches, tokenizer_path, end_id)):
            ids = batch.column("ids")
            offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1] // 4
            values = np.frombuffer(ids.buffers()[2], "<u4")[offsets[0] : offsets[-1]]
            row = [shard, chunk, before, len(values), batch.column("doc_id").to_pylist(), np.diff(offsets).tolist(), simple8b.encode(values)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                ["shard", "chunk", "n_before", "n_ids", "doc_ids", "lengths", "stream"],
            )
            before += len(values)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` is binary,
    little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.schema(SCHEMA).parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, doc_ids, lengths = (batch.column(k)[row].as_py() for k in range(4))
                ids = simple8b.decode(batch.column(4)[row].as_py()).astype("<u4")
                offsets = np.concatenate([[0], np.cumsum(np.array(lengths, dtype=np.int64))])
                column = pa.Array.from_buffers(
                    pa.binary(), len(doc_ids), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(doc_ids), shard, np.int32)), pa.array(doc_ids, pa.int64()), pa.array(before + offsets[:-1]), column],
                    ["shard", "doc_id", "place", "ids"],
                )

    docs = files.select("shard", "n_before", "doc_ids", "lengths", "stream").mapInArrow(
        read, "shard int, doc_id long, place long, ids binary"
    )
    earlier = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # One row for each shard, of which there are at most as many as shuffle partitions.
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "ids")
