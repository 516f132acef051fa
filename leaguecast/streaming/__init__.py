"""Incremental refresh of stored results and standings with Structured Streaming."""
