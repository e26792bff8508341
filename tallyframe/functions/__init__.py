"""Column expressions: each function takes columns and returns columns."""
