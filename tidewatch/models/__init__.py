"""Baselines, forecasts and classifiers trained on the logs."""
