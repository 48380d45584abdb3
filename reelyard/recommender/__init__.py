"""Recommender: train/test splitting, model training and evaluation, and top-k recommendations."""
