"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so a watermark cannot bound a state store. They keep their state in
the target table instead and merge each micro-batch idempotently, so it is safe for Spark to reprocess the last
batch after a failure.
"""
