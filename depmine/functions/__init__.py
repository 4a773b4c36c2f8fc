"""Column expressions for string parsing, exact decimal comparisons, timestamps and sets of names."""
