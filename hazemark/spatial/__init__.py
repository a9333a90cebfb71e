"""Spatial analyses. Stations are joined on grid cells to avoid cross joins."""
