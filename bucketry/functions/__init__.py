"""Column expressions: list cleaning, parameter parsing and JSON bodies."""
