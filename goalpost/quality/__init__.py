"""Data quality checks that gate publication, and reports that tell data providers what to fix."""
