"""Spark jobs and DataFrame operators for a directory of businesses and their star ratings."""

__version__ = "0.1.0"
