"""Sinks for the event log, staged extracts, day-partitioned tables and the mart."""
