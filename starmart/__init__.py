"""A star-schema warehouse for vehicle sales, built and refreshed with PySpark."""

__version__ = "0.1.0"
