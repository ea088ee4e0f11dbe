"""Structured Streaming jobs: files and change rows processed as they arrive."""
