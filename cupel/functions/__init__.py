"""Column expressions for JSON parsing, UTC date arithmetic, identifiers and scores."""
