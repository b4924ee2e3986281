"""Structured Streaming jobs over sale lines and landed CSV files."""
