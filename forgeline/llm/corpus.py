"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import ctypes
import functools
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.session import checkpoint_dir

#: Separators of words in every operator that counts or compares words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the shared checkpoints and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs no recomputation of the steps before, and all readers see
    the same rows.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_part(key: str, parts: int):
    """``crc32`` of a key's text form modulo ``parts``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


#: What tasks of a worker keep for later ones, and what the current task has asked for.
_KEPT: dict = {}
_ASKED: set = set()


def kept_in_worker(key, make: Callable):
    """``make()``, kept for the tasks that a worker runs next as long as they ask for it."""
    _ASKED.add(key)
    if key not in _KEPT:
        _KEPT[key] = make()
        _return_freed()  # what loading took besides
    return _KEPT[key]


def _return_freed() -> None:
    """Return freed memory to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not in every C library
        trim(0)


def gives_back_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Let a function of Arrow batches return memory to the system when its task ends.

    A worker runs many tasks of different steps.  What one has freed would
    otherwise stay with the worker, and so would what earlier steps have kept, and a
    long job would need ever more memory.
    """

    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _ASKED.clear()
        try:
            yield from work(batches)
        finally:
            for key in _KEPT.keys() - _ASKED:
                del _KEPT[key]
            _return_freed()

    return run
