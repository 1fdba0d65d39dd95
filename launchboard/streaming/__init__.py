"""Structured Streaming jobs that incrementally update tables as data arrives.

These jobs accept arbitrarily late data, so none uses a watermark. Batch writes are idempotent.
Combined with Spark's checkpointing, this makes the results independent of arrival order, batch
boundaries and restarts.
"""
