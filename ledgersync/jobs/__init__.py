"""Restartable batch jobs that read source tables and publish their results to a store."""
