"""Structured Streaming variants of organisation coding and its review queue."""
