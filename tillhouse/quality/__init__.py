"""Data quality checks that pass or fail a load, and audits that identify data to repair."""
