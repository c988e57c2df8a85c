"""Streaming jobs that incrementally update warehouse tables.

Plays can arrive months late and must still be counted, so no stream uses a watermark. State is
kept in partitioned tables rather than Spark's state store, where it would grow without bound.
Each micro-batch reads and rewrites only the affected partitions.
"""
