"""Column expressions for cleaning cell values, using only built-in Spark functions."""
