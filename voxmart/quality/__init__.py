"""Read-only data quality checks and audits that return their findings."""
