"""Structured Streaming jobs that incrementally update stored tables.

Every job takes a streaming DataFrame and returns the started query. By default it processes all available
data and stops; with an ``interval`` such as ``"1 minute"`` it keeps running. When restarted with the same
output, it resumes from its checkpoint with exactly-once semantics.
"""
