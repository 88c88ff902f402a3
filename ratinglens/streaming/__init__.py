"""Structured Streaming jobs that consume the rating feed and the request log."""
