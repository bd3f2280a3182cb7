"""Column expressions: time-text parsing, UTC formatting and report text."""
