"""Column expressions that use only built-in Spark functions and work in batch and streaming queries."""
