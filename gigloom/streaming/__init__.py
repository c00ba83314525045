"""Structured Streaming jobs that keep marketplace results current as changes arrive."""
