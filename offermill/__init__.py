"""Spark pipeline that loads raw supplier offer messages into a partitioned mart for reporting."""

__version__ = "0.1.0"
