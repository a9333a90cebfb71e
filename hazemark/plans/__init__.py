"""Warehouse load jobs that define what is merged and written, and in what order."""
