"""Structured Streaming jobs that incrementally update audit tables as records arrive."""
