"""Data sources and sinks: the stage, input tables, warehouse tables and scratch storage."""
