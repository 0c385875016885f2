"""Structured Streaming jobs: micro-batches of raw messages merged into served tables."""
