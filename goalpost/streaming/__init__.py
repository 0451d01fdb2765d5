"""Structured Streaming jobs: the event consumer and the tables maintained from its updates."""
