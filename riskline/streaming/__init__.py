"""Structured Streaming jobs: scoring, landing and stateful user features."""
