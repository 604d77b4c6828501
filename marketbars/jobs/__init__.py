"""Batch jobs that modify stored data. Each job is safe to rerun after a failure."""
