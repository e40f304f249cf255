"""Batch jobs that load or update a stored warehouse. Each is safe to rerun after an interruption."""
