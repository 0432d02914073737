"""Batch jobs that run operators against the warehouse and the image store."""
