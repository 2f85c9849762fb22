"""Reusable DataFrame transformations for jobs, reports and streams."""
