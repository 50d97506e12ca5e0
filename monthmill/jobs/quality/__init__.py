"""Data quality checks and reports for the source tables."""
