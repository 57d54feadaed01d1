"""Structured Streaming jobs that keep the analytical table and daily counts current."""
