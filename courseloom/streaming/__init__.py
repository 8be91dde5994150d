"""Structured Streaming jobs for incoming documents and timings."""
