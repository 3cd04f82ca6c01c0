"""Column expressions for readings: validation, typing, units, rounding and period keys."""
