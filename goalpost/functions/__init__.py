"""Column expressions: cell parsing, rounding, scoring against targets, UTC time and JSON."""
