"""Batch analyses of the stored update events, the largest and most skewed table."""
