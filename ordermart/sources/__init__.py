"""Readers for order event sources: Parquet tables, CSV extracts, JSON topics and databases."""
