"""Text corpus preparation for LLM training. The rest of the package does not depend on it."""
