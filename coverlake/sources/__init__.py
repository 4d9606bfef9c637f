"""Data sources and sinks: exports, CSV files, the lake and scratch tables."""
