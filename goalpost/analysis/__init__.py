"""Analyses of the yearly results: target attainment, progress over time, and rankings."""
