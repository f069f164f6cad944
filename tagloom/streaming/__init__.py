"""Streaming jobs that consume the input tables and keep stored tables up to date."""
