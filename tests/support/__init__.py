"""Shared synthetic test data and comparison helpers."""
