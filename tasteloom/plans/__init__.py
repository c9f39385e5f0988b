"""Batch jobs that read inputs, run operators and publish tables."""
