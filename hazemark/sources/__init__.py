"""Readers and writers for Parquet folders, landed JSON pages, the paginated web API and databases."""
