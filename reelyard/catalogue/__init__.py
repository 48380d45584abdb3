"""Cleaning, auditing, flattening and reporting for the movie catalogue."""
