"""Batch jobs that load, repair and audit warehouse tables."""
