"""Structured Streaming jobs that converge to their batch twins."""
