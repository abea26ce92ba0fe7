"""Column expressions for timestamp arithmetic, parsing, rolling statistics and report formatting."""
