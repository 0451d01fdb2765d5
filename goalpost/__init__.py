"""Goalpost: track measured indicators against yearly targets on Apache Spark."""

__version__ = "0.1.0"
