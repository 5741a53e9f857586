"""Batch jobs that read input locations and write output tables. Each is safe to retry."""
