"""Structured Streaming jobs and helpers for replaying archived tables through them."""
