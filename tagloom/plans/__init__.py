"""Batch jobs. Each takes a session and the folder of input tables, and returns its result.

Jobs that store something also take ``output_dir``. Without one they write to a new folder in
the shared scratch space, which suits trial runs.
"""
