"""Column expressions and table-wide statistics."""
