"""Batch jobs that process source data through bronze, silver, the quality gate and gold."""
