"""Column-level expressions: parsing, time and the scoring rules."""
