"""Column expressions: JSON and number parsing, money arithmetic, calendar attributes, smoothing."""
