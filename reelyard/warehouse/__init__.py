"""Warehouse layer: CSV ingestion and the denormalized table that joins movies, ratings and credits."""
