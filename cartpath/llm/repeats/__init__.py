"""Exact substring deduplication using external-memory suffix arrays."""
