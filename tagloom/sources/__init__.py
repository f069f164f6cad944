"""I/O for input tables, persisted results, file directories and HTTP resources."""
