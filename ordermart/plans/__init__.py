"""Batch jobs: the daily run, backfills, refreshes and maintenance of the log and its derived tables."""
