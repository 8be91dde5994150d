"""Column expressions for JSON parsing, numeric parsing and array operations."""
