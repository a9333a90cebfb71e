"""Structured Streaming jobs whose results do not depend on arrival order, batch sizes or restarts.

Readings can arrive weeks late and may be corrected at any time, so no job sets an event-time
watermark: one up-to-date station would advance it and cause rows from lagging stations to be dropped.
"""
