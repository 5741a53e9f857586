"""Structured Streaming jobs over the logs.

Each job module defines `NAME`, the `SERVICES` whose logs it reads, `start(arrivals, output_dir)`,
which returns the running query, and `read(spark, output_dir)`, which returns its current result.
A job keeps its checkpoint under `output_dir`, and all its writes are idempotent, so it can be
stopped and restarted at any time.
"""
