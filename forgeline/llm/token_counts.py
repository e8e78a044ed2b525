"""Token counts by a two-tier lookup on the map side."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.tokens import PRE_TOKEN, TextEncoder, encoder, tokenizer_json

#: Entries of the broadcast table of frequent pre-tokens, about 5 MB in memory.
FREQUENT_ENTRIES = 1 << 16
#: Frequency sketches merged side by side before the last merge.
SKETCH_GROUPS = 64


def frequent_pre_tokens(docs: DataFrame, entries: int = FREQUENT_ENTRIES) -> list[str]:
    """The most frequent pre-tokens of all texts, up to ``entries``.

    Every task keeps a frequent-items sketch of its own pre-tokens and only
    the sketches, of bounded size, travel.  Counts are approximate, which can
    change how fast a token is looked up but not its length.
    """
    pieces = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(PRE_TOKEN), F.lit(0))).alias("piece"),
        (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
    top = (pieces.groupBy("part")
           .agg(F.expr(f"approx_top_k_accumulate(piece, {2 * entries})").alias("sketch"))
           .groupBy((F.col("part") < 0).alias("all"))  # without a key, an empty task would add a sketch of no type
           .agg(F.expr(f"approx_top_k_combine(sketch, {2 * entries})").alias("sketch"))
           .select(F.expr(f"approx_top_k_estimate(sketch, {entries})").alias("top")).first())
    return [row["item"] for row in (top["top"] if top else None) or [] if row["item"]]


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit.

    A compact table of frequent pre-token lengths is broadcast.  Pre-tokens it
    lacks are encoded once per worker and cached there, so no pre-token is
    shuffled.  A null text counts as empty (0 tokens); repeated rows and rows
    without a doc_id are counted each on their own; other columns are ignored.
    """
    spec = tokenizer_json(tokenizer)
    spark = docs.sparkSession
    once = TextEncoder(spec)
    table = {p: once.count(p) for p in frequent_pre_tokens(docs)}
    shared = spark.sparkContext.broadcast((spec, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, table = shared.value
        texts = encoder(spec)
        for batch in batches:
            n = [texts.count(t.as_py(), table) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                   "n_tokens": pa.array(n, pa.int64())})

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
