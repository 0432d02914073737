"""Structured Streaming jobs for ingesting and monitoring the offer feed."""
