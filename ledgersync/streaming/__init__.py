"""Structured Streaming jobs that incrementally update a store from incoming feeds."""
