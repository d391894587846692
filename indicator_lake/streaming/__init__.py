"""Structured Streaming jobs over landed tables.

Each job reads a landed table as a file stream, keeps its progress (and any
state) in a checkpoint folder, and writes through ``foreachBatch`` with
writes keyed by the micro-batch id, so a batch replayed after a failure
rewrites its own output instead of adding to it. Jobs run once over all
available input (``availableNow``) or on a processing-time trigger such as
every 30 minutes.
"""
