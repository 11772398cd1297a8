"""Common operator utilities for arrays, Python tasks, shared storage and document keys."""
