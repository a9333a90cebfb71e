"""Data quality checks for the source, the loads and the stored tables."""
