"""Structured Streaming versions of the totals, word count and cell merge jobs.

Each job keeps its running state in Spark's state store (checkpointed), and
every micro-batch upserts the keys it changed into a keyed change-log table:
batch ``N`` writes folder ``batch=N`` with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it.  Readers take the
latest row per key.  Together this gives exactly-once results across stops
and restarts.
"""
