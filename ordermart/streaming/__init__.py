"""Structured Streaming jobs that keep the log, the mart and their monitors current, and resume after any stop."""
