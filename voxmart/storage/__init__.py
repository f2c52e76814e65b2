"""Parquet storage for job output, and the commit protocols that make it visible to readers."""
