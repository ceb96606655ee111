"""Structured Streaming jobs. Each consumes streaming DataFrames and maintains tables in an output folder."""
