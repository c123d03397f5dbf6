"""Structured Streaming jobs: the periodic ingest and rollup jobs run as streams.

Every stream reads files landing in a folder, processes each micro-batch with
``foreachBatch``, and keeps its progress in a checkpoint folder, so a stopped
stream resumes where it left off. Writes are keyed by batch: a micro-batch
replayed after a failure overwrites its own output instead of adding to it.
"""
