"""Column expressions, all independent of the session time zone."""
