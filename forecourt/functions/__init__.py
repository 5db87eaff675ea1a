"""Column expressions for row-level parsing and transformation."""
