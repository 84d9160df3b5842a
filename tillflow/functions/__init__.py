"""Column expressions for parsing and formatting values. Malformed input returns null instead of raising."""
