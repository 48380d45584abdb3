"""Spark jobs for a movie catalogue and its ratings: cleaning, profiling, warehousing and recommendations."""

__version__ = "0.1.0"
