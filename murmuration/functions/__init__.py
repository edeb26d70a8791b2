"""Column-level building blocks: pure expressions over built-in functions."""
