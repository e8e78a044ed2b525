"""Prepares a corpus for training: filters, deduplicates, cleans and packs ``documents``.

Every stage reads what the stage before it has written, so a failed run loses
at most the stage at work.  All stages but the last return the columns of
``documents``; the last gives each piece of text its place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.corpus import read_table, stored
from forgeline.llm.decontaminate import drop_contaminated
from forgeline.llm.jaccard_join import keep_one_of_each
from forgeline.llm.packing import pack_documents
from forgeline.llm.queries import new_folder
from forgeline.llm.secret_scan import mask_secrets, scan_secrets
from forgeline.llm.toxicity import drop_toxic


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows where a text changed."""
    found = scan_secrets(docs, new_folder(spark, "secret-ledger")).withColumn("text", mask_secrets())
    if "n_chars" in docs.columns:
        size = F.when(F.col("secrets").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        found = found.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_document_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
