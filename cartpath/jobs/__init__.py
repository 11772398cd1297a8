"""Batch jobs that chain operators to produce warehouse tables, exports and a run report."""
