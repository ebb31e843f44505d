"""Column expressions: labels, flags, measures and sort orders."""
