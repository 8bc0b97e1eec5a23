"""Structured Streaming load of landed history records into the history table."""
