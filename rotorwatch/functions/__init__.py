"""Column expressions for numeric operations, text parsing, deterministic sampling, messages and feature vectors."""
