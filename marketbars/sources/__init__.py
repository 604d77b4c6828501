"""Storage I/O for input tables, the warehouse, raw files and databases."""
