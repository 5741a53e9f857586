"""Idempotent sinks: retrying a write never duplicates its output."""
