"""Structured Streaming jobs: signed events and campaign files as they arrive."""
