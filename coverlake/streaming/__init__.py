"""Structured Streaming jobs that incrementally update a lake as data arrives."""
