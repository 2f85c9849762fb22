"""Reports on the log and the mart: lateness, restatements, order lifecycles, duplicates, data quality and customers.

Unless documented otherwise, reports accept a log with string or typed dates and timestamps, and skip events where
either is unparseable. Statuses are matched exactly, and amounts are summed exactly before rounding to cents.
"""
