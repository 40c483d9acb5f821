"""Column expressions for JSON, text, UTC timestamps and response validation."""
