"""Column expressions: money and ratio rounding, business labels, text standardization."""
