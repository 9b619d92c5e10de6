"""Column expressions for JSON, typed values, row payloads, timestamps and identifiers."""
