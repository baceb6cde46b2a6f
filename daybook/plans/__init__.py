"""Batch jobs that modify the warehouse: loads, reloads and repairs."""
