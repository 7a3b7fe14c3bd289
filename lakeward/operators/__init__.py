"""DataFrame operators: each takes and returns DataFrames (sinks also write)."""
