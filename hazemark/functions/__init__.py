"""Text, exact numeric, datetime and geospatial column expressions, built from native Spark functions."""
