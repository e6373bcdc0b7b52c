"""Dimensional ELT on Spark with data contract validation."""

__version__ = "0.1.0"
