"""Structured Streaming jobs: continuous ingest and running aggregates.

Every stream keeps its progress in a checkpoint folder.  Sinks are written
with ``foreachBatch`` keyed by the micro-batch id, so a micro-batch that is
replayed after a failure replaces its own output instead of adding to it.
"""
