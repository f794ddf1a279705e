"""Structured Streaming monitors over landing data."""
