"""Models fitted to the stored readings."""
