"""Structured Streaming jobs that incrementally update tables from the live feeds.

Late data must never be dropped, so there is no watermark, and without one Spark's state store
would grow unbounded. Jobs keep their state in tables instead, laid out so that a micro-batch does
not rewrite them in full. Each commit records its batch ID, which makes reprocessing a batch after
a failure idempotent.
"""
