"""Column expressions for parsing, calendar fields, the rating scale and error metrics."""
