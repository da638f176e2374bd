"""Column expressions: ISO weeks, safe arithmetic and text parsing."""
