"""Continuous maintenance of the facts and quote tables as new files land.

Each stream reads a landing folder of Parquet files with Structured Streaming
and merges every micro-batch into partitioned tables (``foreachBatch``). The
merge is idempotent, so a micro-batch replayed after a stop changes nothing,
and the file source's checkpoint guarantees no file is skipped.
"""
