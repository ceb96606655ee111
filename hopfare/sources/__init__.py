"""Typed readers for the input tables, and restart-safe writers for the results."""
