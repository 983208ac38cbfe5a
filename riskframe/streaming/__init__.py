"""Structured Streaming jobs that keep per-customer and per-category tables current."""
