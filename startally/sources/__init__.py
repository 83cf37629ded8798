"""I/O utilities: stored tables, ``::``-delimited text, overwrite-safe sinks and the shared scratch directory."""
