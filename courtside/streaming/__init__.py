"""Structured Streaming versions of ingest and the live views.

Every query reads topic records (Kafka, or a folder of record files), keeps
its progress in a checkpoint folder, and writes exactly once: file sinks
through Spark's commit log, aggregate tables through keyed upserts whose
rewrite of a key is idempotent when a micro-batch is replayed.
"""
