"""Starmill: build, validate and maintain a sales data warehouse with PySpark."""

__version__ = "0.1.0"
