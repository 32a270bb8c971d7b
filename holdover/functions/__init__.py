"""Column expressions: UTC arithmetic and payload decoding."""
