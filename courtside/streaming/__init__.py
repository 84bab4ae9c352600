"""Structured Streaming jobs over the game feed."""
