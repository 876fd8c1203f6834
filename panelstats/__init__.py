"""Prepare, profile and model entity-by-period tables, such as players by season, on Spark."""

__version__ = "0.1.0"
