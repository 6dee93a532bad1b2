"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

Each job takes a streaming DataFrame and returns a `DataStreamWriter`; the caller sets the
trigger and starts the query. Checkpoints are stored in the warehouse alongside their tables.
Spark replays the last micro-batch after a crash, so every job's writes are idempotent.
No job uses a watermark, because a ledger must accept postings no matter how late they arrive.
"""
