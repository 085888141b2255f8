"""Structured Streaming versions of the live jobs.

Every stream reads landed files with a declared schema, keeps its progress in
a checkpoint folder, and writes either an append-only file table (exactly once
through the file sink's commit log) or a keyed upsert log (``foreachBatch``
rewriting its own batch partition, so a replayed batch never lands twice).
"""
