"""Column expressions for text, time, exact arithmetic and distance."""
