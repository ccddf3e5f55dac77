"""Column expressions: projections, polygon tests and text parsing."""
