"""Structured Streaming jobs: the arrivals feed and the landing folder."""
