"""Column expressions: address, time and number parsing, and scores."""
