"""Batch jobs that maintain the stored tables."""
