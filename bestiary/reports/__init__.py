"""Operational reports on the data lake: requests, data loss, changes and data quality."""
