"""Token ids of a corpus in compact binary blocks, written and read in parallel.

A file set is a Parquet folder with one row per block: its place (``part``,
``block``), the doc_ids and lengths of its documents, the number of its ids and
the coded ids.  Blocks are coded and checked on their own, so any of them can
be read without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.llm.range_coder import decode_block, encode_block
from forgeline.llm.tokens import END_ID, encoder, tokenizer_json

#: A block is closed once it holds this many ids; documents are never split.
BLOCK_IDS = 1 << 20
BLOCKS = ("part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
          "payload binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text, each followed by the end id, in ascending doc_id order.

    A null text is empty and yields the end id alone.  Rows without a doc_id
    come first; rows that share one follow each other in the order of their
    texts.  Other columns are ignored.  An empty table yields no block.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([END_ID], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, number = encoder(spec.value), 0
        doc_ids, ids, size, part = [], [], 0, None

        def block() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            data = encode_block(np.frombuffer(b"".join(ids), "<u4"))
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "payload": pa.array([data], pa.binary())})

        for batch in batches:
            part = batch["part"][0].as_py() if batch.num_rows else part
            found = texts.ids_of_all(text.as_py() for text in batch["text"])
            for doc_id, own in zip(batch["doc_id"], found, strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(own + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: doc_id, start (ids before it in the whole set), n_tokens, ids_crc32.

    A damaged block ends the job with an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode_block(batch["payload"][row].as_py()).tobytes()
                lengths = batch["lengths"][row].values.to_numpy()
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[4 * (e - n):4 * e]) for n, e in zip(lengths, ends, strict=True)]
                yield pa.record_batch({
                    "part": pa.array([batch["part"][row].as_py()] * len(ends), pa.int32()),
                    "block": pa.array([batch["block"][row].as_py()] * len(ends), pa.int32()),
                    "doc_id": batch["doc_ids"][row].values, "start": pa.array(ends - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crcs, pa.int64())})

    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    starts = (blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("before")))
    found = blocks.select("part", "block", "doc_ids", "lengths", "payload").mapInArrow(
        documents, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
