"""Structured Streaming jobs.

Every job reads a stream, checkpoints its progress and state under a folder
the caller names, and writes through ``foreachBatch`` with the micro-batch id,
so a micro-batch replayed after a failure rewrites the same output instead of
adding to it.
"""
