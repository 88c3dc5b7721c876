"""Streaming load of the message feed."""
