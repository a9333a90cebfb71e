"""Generic DataFrame transformations, independent of the air quality domain."""
