"""Locality and station reports built from the fact table."""
