"""Schema-validating readers for event logs, exports, databases and settings."""
