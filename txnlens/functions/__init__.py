"""Column-expression helpers: rounding, calendar, flags and text."""
