"""Jobs over the tables of a corpus folder; each takes (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.corpus import crc_part, read_table
from forgeline.llm.decontaminate import find_contaminated
from forgeline.llm.jaccard_join import link_similar
from forgeline.llm.language_id import identify_languages, train_language_model
from forgeline.llm.packing import pack_documents
from forgeline.llm.quality_rules import apply_quality_rules
from forgeline.llm.secret_scan import RULES, scan_secrets
from forgeline.llm.sentence_spans import drop_repeated_spans
from forgeline.llm.token_counts import token_counts
from forgeline.llm.token_files import read_token_files, write_token_files
from forgeline.llm.toxicity import score_toxicity
from forgeline.llm.vector_search import nearest_vectors
from forgeline.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name nobody has used yet, where all executors can write."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return find_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, their places, and a digest of the places."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                         new_folder(spark, "secret-ledger"))
    none = F.array().cast(found.schema["secrets"].dataType)
    found = found.select("doc_id", F.coalesce("secrets", none).alias("secrets"))
    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in RULES],
                        F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, without these passages."""
    return drop_repeated_spans(read_table(spark, data_dir, "documents"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    labels = read_table(spark, data_dir, "labels").where(crc_part("doc_id", 5) != 0)
    return (score_toxicity(read_table(spark, data_dir, "documents"), labels)
            .select("doc_id", (crc_part("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every piece of every document in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), 1024)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chained by a Jaccard similarity of 0.75 or more of their 5-word shingles."""
    return link_similar(read_table(spark, data_dir, "documents"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token blocks and report what the files hold."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(crc_part("doc_id", 4) != 2))
    return (identify_languages(docs, model)
            .select("doc_id", (crc_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
