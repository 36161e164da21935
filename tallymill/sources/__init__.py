"""Data sources and sinks: input tables, stored tables and shared scratch space."""
