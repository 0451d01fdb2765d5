"""Data sources and sinks: CSV files, stored tables, topics and the area dimension."""
