"""Batch jobs that build, refresh and validate the stored layers of a lake."""
