"""Structured Streaming jobs that incrementally update stored tables as charges and changes arrive."""
