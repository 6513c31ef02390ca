"""Streaming jobs that incrementally update stored tables as files and records arrive.

Charges arrive months after their gas days and revisions have no deadline, so any watermark would
drop valid late data. The jobs are therefore stateless: each micro-batch is merged into the stored
tables with the same operators as in batch mode. Merges are idempotent, so retries are safe.
"""
