"""Scoring and forecasting models, each evaluated on held-out data."""
