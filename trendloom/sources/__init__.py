"""Data sources and sinks: input tables, topics, feeds, warehouse tables and scratch space."""
