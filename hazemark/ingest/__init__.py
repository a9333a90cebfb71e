"""Parse landed pages and the flat feed into validated, typed rows. This package does not write tables."""
