"""Product metrics, daily reports and anomaly alerts over feed and messenger event logs."""

__version__ = "0.1.0"
