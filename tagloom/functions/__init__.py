"""Column expressions and executor-side helpers that process a single page, image or audio clip."""
