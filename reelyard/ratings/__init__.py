"""Rating filters, sampling, and aggregations by movie, user and time."""
