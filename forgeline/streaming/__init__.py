"""Incremental ingestion with Structured Streaming.

Each job reads raw export files as they land in a folder, processes every
micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off.  Batch writes are
idempotent (anti-joined against what is stored), so a batch replayed after
a failure neither loses nor repeats rows.
"""
