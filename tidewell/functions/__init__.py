"""Column expressions: dates, flags and shuffle keys."""
